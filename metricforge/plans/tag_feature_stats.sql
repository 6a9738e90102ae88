-- Fitted preparation of each sensor tag on the labelled training rows.
WITH tr AS (SELECT * FROM tag_readings WHERE CASE WHEN NOT isnan(target1) AND NOT isinf(target1) THEN target1 END IS NOT NULL AND CASE WHEN NOT isnan(target2) AND NOT isinf(target2) THEN target2 END IS NOT NULL AND CASE WHEN NOT isnan(target3) AND NOT isinf(target3) THEN target3 END IS NOT NULL AND CASE WHEN NOT isnan(target4) AND NOT isinf(target4) THEN target4 END IS NOT NULL),
s AS (SELECT 'tag_1' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_1) AND NOT isinf(tag_1) THEN tag_1 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_1) AND NOT isinf(tag_1) THEN tag_1 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_2' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_2) AND NOT isinf(tag_2) THEN tag_2 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_2) AND NOT isinf(tag_2) THEN tag_2 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_3' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_3) AND NOT isinf(tag_3) THEN tag_3 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_3) AND NOT isinf(tag_3) THEN tag_3 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_4' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_4) AND NOT isinf(tag_4) THEN tag_4 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_4) AND NOT isinf(tag_4) THEN tag_4 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_5' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_5) AND NOT isinf(tag_5) THEN tag_5 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_5) AND NOT isinf(tag_5) THEN tag_5 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_6' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_6) AND NOT isinf(tag_6) THEN tag_6 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_6) AND NOT isinf(tag_6) THEN tag_6 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_7' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_7) AND NOT isinf(tag_7) THEN tag_7 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_7) AND NOT isinf(tag_7) THEN tag_7 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_8' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_8) AND NOT isinf(tag_8) THEN tag_8 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_8) AND NOT isinf(tag_8) THEN tag_8 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_9' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_9) AND NOT isinf(tag_9) THEN tag_9 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_9) AND NOT isinf(tag_9) THEN tag_9 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_10' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_10) AND NOT isinf(tag_10) THEN tag_10 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_10) AND NOT isinf(tag_10) THEN tag_10 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_11' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_11) AND NOT isinf(tag_11) THEN tag_11 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_11) AND NOT isinf(tag_11) THEN tag_11 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_12' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_12) AND NOT isinf(tag_12) THEN tag_12 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_12) AND NOT isinf(tag_12) THEN tag_12 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_13' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_13) AND NOT isinf(tag_13) THEN tag_13 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_13) AND NOT isinf(tag_13) THEN tag_13 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_14' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_14) AND NOT isinf(tag_14) THEN tag_14 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_14) AND NOT isinf(tag_14) THEN tag_14 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_15' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_15) AND NOT isinf(tag_15) THEN tag_15 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_15) AND NOT isinf(tag_15) THEN tag_15 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_16' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_16) AND NOT isinf(tag_16) THEN tag_16 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_16) AND NOT isinf(tag_16) THEN tag_16 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_17' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_17) AND NOT isinf(tag_17) THEN tag_17 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_17) AND NOT isinf(tag_17) THEN tag_17 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_18' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_18) AND NOT isinf(tag_18) THEN tag_18 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_18) AND NOT isinf(tag_18) THEN tag_18 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_19' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_19) AND NOT isinf(tag_19) THEN tag_19 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_19) AND NOT isinf(tag_19) THEN tag_19 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_20' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_20) AND NOT isinf(tag_20) THEN tag_20 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_20) AND NOT isinf(tag_20) THEN tag_20 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_21' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_21) AND NOT isinf(tag_21) THEN tag_21 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_21) AND NOT isinf(tag_21) THEN tag_21 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_22' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_22) AND NOT isinf(tag_22) THEN tag_22 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_22) AND NOT isinf(tag_22) THEN tag_22 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_23' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_23) AND NOT isinf(tag_23) THEN tag_23 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_23) AND NOT isinf(tag_23) THEN tag_23 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_24' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_24) AND NOT isinf(tag_24) THEN tag_24 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_24) AND NOT isinf(tag_24) THEN tag_24 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_25' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_25) AND NOT isinf(tag_25) THEN tag_25 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_25) AND NOT isinf(tag_25) THEN tag_25 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_26' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_26) AND NOT isinf(tag_26) THEN tag_26 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_26) AND NOT isinf(tag_26) THEN tag_26 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_27' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_27) AND NOT isinf(tag_27) THEN tag_27 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_27) AND NOT isinf(tag_27) THEN tag_27 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_28' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_28) AND NOT isinf(tag_28) THEN tag_28 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_28) AND NOT isinf(tag_28) THEN tag_28 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_29' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_29) AND NOT isinf(tag_29) THEN tag_29 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_29) AND NOT isinf(tag_29) THEN tag_29 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_30' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_30) AND NOT isinf(tag_30) THEN tag_30 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_30) AND NOT isinf(tag_30) THEN tag_30 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_31' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_31) AND NOT isinf(tag_31) THEN tag_31 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_31) AND NOT isinf(tag_31) THEN tag_31 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_32' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_32) AND NOT isinf(tag_32) THEN tag_32 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_32) AND NOT isinf(tag_32) THEN tag_32 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_33' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_33) AND NOT isinf(tag_33) THEN tag_33 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_33) AND NOT isinf(tag_33) THEN tag_33 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_34' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_34) AND NOT isinf(tag_34) THEN tag_34 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_34) AND NOT isinf(tag_34) THEN tag_34 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_35' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_35) AND NOT isinf(tag_35) THEN tag_35 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_35) AND NOT isinf(tag_35) THEN tag_35 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_36' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_36) AND NOT isinf(tag_36) THEN tag_36 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_36) AND NOT isinf(tag_36) THEN tag_36 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_37' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_37) AND NOT isinf(tag_37) THEN tag_37 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_37) AND NOT isinf(tag_37) THEN tag_37 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_38' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_38) AND NOT isinf(tag_38) THEN tag_38 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_38) AND NOT isinf(tag_38) THEN tag_38 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_39' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_39) AND NOT isinf(tag_39) THEN tag_39 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_39) AND NOT isinf(tag_39) THEN tag_39 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_40' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_40) AND NOT isinf(tag_40) THEN tag_40 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_40) AND NOT isinf(tag_40) THEN tag_40 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_41' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_41) AND NOT isinf(tag_41) THEN tag_41 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_41) AND NOT isinf(tag_41) THEN tag_41 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_42' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_42) AND NOT isinf(tag_42) THEN tag_42 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_42) AND NOT isinf(tag_42) THEN tag_42 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_43' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_43) AND NOT isinf(tag_43) THEN tag_43 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_43) AND NOT isinf(tag_43) THEN tag_43 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_44' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_44) AND NOT isinf(tag_44) THEN tag_44 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_44) AND NOT isinf(tag_44) THEN tag_44 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_45' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_45) AND NOT isinf(tag_45) THEN tag_45 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_45) AND NOT isinf(tag_45) THEN tag_45 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_46' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_46) AND NOT isinf(tag_46) THEN tag_46 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_46) AND NOT isinf(tag_46) THEN tag_46 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_47' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_47) AND NOT isinf(tag_47) THEN tag_47 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_47) AND NOT isinf(tag_47) THEN tag_47 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_48' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_48) AND NOT isinf(tag_48) THEN tag_48 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_48) AND NOT isinf(tag_48) THEN tag_48 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_49' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_49) AND NOT isinf(tag_49) THEN tag_49 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_49) AND NOT isinf(tag_49) THEN tag_49 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_50' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_50) AND NOT isinf(tag_50) THEN tag_50 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_50) AND NOT isinf(tag_50) THEN tag_50 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_51' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_51) AND NOT isinf(tag_51) THEN tag_51 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_51) AND NOT isinf(tag_51) THEN tag_51 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_52' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_52) AND NOT isinf(tag_52) THEN tag_52 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_52) AND NOT isinf(tag_52) THEN tag_52 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_53' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_53) AND NOT isinf(tag_53) THEN tag_53 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_53) AND NOT isinf(tag_53) THEN tag_53 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_54' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_54) AND NOT isinf(tag_54) THEN tag_54 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_54) AND NOT isinf(tag_54) THEN tag_54 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_55' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_55) AND NOT isinf(tag_55) THEN tag_55 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_55) AND NOT isinf(tag_55) THEN tag_55 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_56' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_56) AND NOT isinf(tag_56) THEN tag_56 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_56) AND NOT isinf(tag_56) THEN tag_56 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_57' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_57) AND NOT isinf(tag_57) THEN tag_57 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_57) AND NOT isinf(tag_57) THEN tag_57 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_58' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_58) AND NOT isinf(tag_58) THEN tag_58 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_58) AND NOT isinf(tag_58) THEN tag_58 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_59' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_59) AND NOT isinf(tag_59) THEN tag_59 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_59) AND NOT isinf(tag_59) THEN tag_59 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_60' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_60) AND NOT isinf(tag_60) THEN tag_60 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_60) AND NOT isinf(tag_60) THEN tag_60 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_61' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_61) AND NOT isinf(tag_61) THEN tag_61 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_61) AND NOT isinf(tag_61) THEN tag_61 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_62' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_62) AND NOT isinf(tag_62) THEN tag_62 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_62) AND NOT isinf(tag_62) THEN tag_62 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_63' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_63) AND NOT isinf(tag_63) THEN tag_63 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_63) AND NOT isinf(tag_63) THEN tag_63 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_64' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_64) AND NOT isinf(tag_64) THEN tag_64 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_64) AND NOT isinf(tag_64) THEN tag_64 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_65' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_65) AND NOT isinf(tag_65) THEN tag_65 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_65) AND NOT isinf(tag_65) THEN tag_65 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_66' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_66) AND NOT isinf(tag_66) THEN tag_66 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_66) AND NOT isinf(tag_66) THEN tag_66 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_67' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_67) AND NOT isinf(tag_67) THEN tag_67 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_67) AND NOT isinf(tag_67) THEN tag_67 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_68' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_68) AND NOT isinf(tag_68) THEN tag_68 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_68) AND NOT isinf(tag_68) THEN tag_68 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_69' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_69) AND NOT isinf(tag_69) THEN tag_69 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_69) AND NOT isinf(tag_69) THEN tag_69 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_70' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_70) AND NOT isinf(tag_70) THEN tag_70 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_70) AND NOT isinf(tag_70) THEN tag_70 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_71' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_71) AND NOT isinf(tag_71) THEN tag_71 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_71) AND NOT isinf(tag_71) THEN tag_71 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_72' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_72) AND NOT isinf(tag_72) THEN tag_72 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_72) AND NOT isinf(tag_72) THEN tag_72 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_73' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_73) AND NOT isinf(tag_73) THEN tag_73 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_73) AND NOT isinf(tag_73) THEN tag_73 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_74' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_74) AND NOT isinf(tag_74) THEN tag_74 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_74) AND NOT isinf(tag_74) THEN tag_74 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_75' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_75) AND NOT isinf(tag_75) THEN tag_75 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_75) AND NOT isinf(tag_75) THEN tag_75 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_76' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_76) AND NOT isinf(tag_76) THEN tag_76 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_76) AND NOT isinf(tag_76) THEN tag_76 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_77' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_77) AND NOT isinf(tag_77) THEN tag_77 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_77) AND NOT isinf(tag_77) THEN tag_77 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_78' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_78) AND NOT isinf(tag_78) THEN tag_78 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_78) AND NOT isinf(tag_78) THEN tag_78 END, 0.5) AS m FROM tr
UNION ALL SELECT 'tag_79' AS feature, count(*) AS n, count(*) FILTER (WHERE CASE WHEN NOT isnan(tag_79) AND NOT isinf(tag_79) THEN tag_79 END IS NULL) AS k, quantile_cont(CASE WHEN NOT isnan(tag_79) AND NOT isinf(tag_79) THEN tag_79 END, 0.5) AS m FROM tr),
f AS (SELECT 'tag_1' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_1) AND NOT isinf(tag_1) THEN tag_1 END, (SELECT m FROM s WHERE feature = 'tag_1'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_1) AND NOT isinf(tag_1) THEN tag_1 END, (SELECT m FROM s WHERE feature = 'tag_1'))) AS std FROM tr
UNION ALL SELECT 'tag_2' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_2) AND NOT isinf(tag_2) THEN tag_2 END, (SELECT m FROM s WHERE feature = 'tag_2'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_2) AND NOT isinf(tag_2) THEN tag_2 END, (SELECT m FROM s WHERE feature = 'tag_2'))) AS std FROM tr
UNION ALL SELECT 'tag_3' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_3) AND NOT isinf(tag_3) THEN tag_3 END, (SELECT m FROM s WHERE feature = 'tag_3'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_3) AND NOT isinf(tag_3) THEN tag_3 END, (SELECT m FROM s WHERE feature = 'tag_3'))) AS std FROM tr
UNION ALL SELECT 'tag_4' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_4) AND NOT isinf(tag_4) THEN tag_4 END, (SELECT m FROM s WHERE feature = 'tag_4'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_4) AND NOT isinf(tag_4) THEN tag_4 END, (SELECT m FROM s WHERE feature = 'tag_4'))) AS std FROM tr
UNION ALL SELECT 'tag_5' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_5) AND NOT isinf(tag_5) THEN tag_5 END, (SELECT m FROM s WHERE feature = 'tag_5'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_5) AND NOT isinf(tag_5) THEN tag_5 END, (SELECT m FROM s WHERE feature = 'tag_5'))) AS std FROM tr
UNION ALL SELECT 'tag_6' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_6) AND NOT isinf(tag_6) THEN tag_6 END, (SELECT m FROM s WHERE feature = 'tag_6'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_6) AND NOT isinf(tag_6) THEN tag_6 END, (SELECT m FROM s WHERE feature = 'tag_6'))) AS std FROM tr
UNION ALL SELECT 'tag_7' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_7) AND NOT isinf(tag_7) THEN tag_7 END, (SELECT m FROM s WHERE feature = 'tag_7'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_7) AND NOT isinf(tag_7) THEN tag_7 END, (SELECT m FROM s WHERE feature = 'tag_7'))) AS std FROM tr
UNION ALL SELECT 'tag_8' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_8) AND NOT isinf(tag_8) THEN tag_8 END, (SELECT m FROM s WHERE feature = 'tag_8'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_8) AND NOT isinf(tag_8) THEN tag_8 END, (SELECT m FROM s WHERE feature = 'tag_8'))) AS std FROM tr
UNION ALL SELECT 'tag_9' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_9) AND NOT isinf(tag_9) THEN tag_9 END, (SELECT m FROM s WHERE feature = 'tag_9'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_9) AND NOT isinf(tag_9) THEN tag_9 END, (SELECT m FROM s WHERE feature = 'tag_9'))) AS std FROM tr
UNION ALL SELECT 'tag_10' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_10) AND NOT isinf(tag_10) THEN tag_10 END, (SELECT m FROM s WHERE feature = 'tag_10'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_10) AND NOT isinf(tag_10) THEN tag_10 END, (SELECT m FROM s WHERE feature = 'tag_10'))) AS std FROM tr
UNION ALL SELECT 'tag_11' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_11) AND NOT isinf(tag_11) THEN tag_11 END, (SELECT m FROM s WHERE feature = 'tag_11'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_11) AND NOT isinf(tag_11) THEN tag_11 END, (SELECT m FROM s WHERE feature = 'tag_11'))) AS std FROM tr
UNION ALL SELECT 'tag_12' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_12) AND NOT isinf(tag_12) THEN tag_12 END, (SELECT m FROM s WHERE feature = 'tag_12'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_12) AND NOT isinf(tag_12) THEN tag_12 END, (SELECT m FROM s WHERE feature = 'tag_12'))) AS std FROM tr
UNION ALL SELECT 'tag_13' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_13) AND NOT isinf(tag_13) THEN tag_13 END, (SELECT m FROM s WHERE feature = 'tag_13'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_13) AND NOT isinf(tag_13) THEN tag_13 END, (SELECT m FROM s WHERE feature = 'tag_13'))) AS std FROM tr
UNION ALL SELECT 'tag_14' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_14) AND NOT isinf(tag_14) THEN tag_14 END, (SELECT m FROM s WHERE feature = 'tag_14'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_14) AND NOT isinf(tag_14) THEN tag_14 END, (SELECT m FROM s WHERE feature = 'tag_14'))) AS std FROM tr
UNION ALL SELECT 'tag_15' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_15) AND NOT isinf(tag_15) THEN tag_15 END, (SELECT m FROM s WHERE feature = 'tag_15'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_15) AND NOT isinf(tag_15) THEN tag_15 END, (SELECT m FROM s WHERE feature = 'tag_15'))) AS std FROM tr
UNION ALL SELECT 'tag_16' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_16) AND NOT isinf(tag_16) THEN tag_16 END, (SELECT m FROM s WHERE feature = 'tag_16'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_16) AND NOT isinf(tag_16) THEN tag_16 END, (SELECT m FROM s WHERE feature = 'tag_16'))) AS std FROM tr
UNION ALL SELECT 'tag_17' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_17) AND NOT isinf(tag_17) THEN tag_17 END, (SELECT m FROM s WHERE feature = 'tag_17'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_17) AND NOT isinf(tag_17) THEN tag_17 END, (SELECT m FROM s WHERE feature = 'tag_17'))) AS std FROM tr
UNION ALL SELECT 'tag_18' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_18) AND NOT isinf(tag_18) THEN tag_18 END, (SELECT m FROM s WHERE feature = 'tag_18'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_18) AND NOT isinf(tag_18) THEN tag_18 END, (SELECT m FROM s WHERE feature = 'tag_18'))) AS std FROM tr
UNION ALL SELECT 'tag_19' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_19) AND NOT isinf(tag_19) THEN tag_19 END, (SELECT m FROM s WHERE feature = 'tag_19'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_19) AND NOT isinf(tag_19) THEN tag_19 END, (SELECT m FROM s WHERE feature = 'tag_19'))) AS std FROM tr
UNION ALL SELECT 'tag_20' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_20) AND NOT isinf(tag_20) THEN tag_20 END, (SELECT m FROM s WHERE feature = 'tag_20'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_20) AND NOT isinf(tag_20) THEN tag_20 END, (SELECT m FROM s WHERE feature = 'tag_20'))) AS std FROM tr
UNION ALL SELECT 'tag_21' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_21) AND NOT isinf(tag_21) THEN tag_21 END, (SELECT m FROM s WHERE feature = 'tag_21'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_21) AND NOT isinf(tag_21) THEN tag_21 END, (SELECT m FROM s WHERE feature = 'tag_21'))) AS std FROM tr
UNION ALL SELECT 'tag_22' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_22) AND NOT isinf(tag_22) THEN tag_22 END, (SELECT m FROM s WHERE feature = 'tag_22'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_22) AND NOT isinf(tag_22) THEN tag_22 END, (SELECT m FROM s WHERE feature = 'tag_22'))) AS std FROM tr
UNION ALL SELECT 'tag_23' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_23) AND NOT isinf(tag_23) THEN tag_23 END, (SELECT m FROM s WHERE feature = 'tag_23'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_23) AND NOT isinf(tag_23) THEN tag_23 END, (SELECT m FROM s WHERE feature = 'tag_23'))) AS std FROM tr
UNION ALL SELECT 'tag_24' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_24) AND NOT isinf(tag_24) THEN tag_24 END, (SELECT m FROM s WHERE feature = 'tag_24'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_24) AND NOT isinf(tag_24) THEN tag_24 END, (SELECT m FROM s WHERE feature = 'tag_24'))) AS std FROM tr
UNION ALL SELECT 'tag_25' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_25) AND NOT isinf(tag_25) THEN tag_25 END, (SELECT m FROM s WHERE feature = 'tag_25'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_25) AND NOT isinf(tag_25) THEN tag_25 END, (SELECT m FROM s WHERE feature = 'tag_25'))) AS std FROM tr
UNION ALL SELECT 'tag_26' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_26) AND NOT isinf(tag_26) THEN tag_26 END, (SELECT m FROM s WHERE feature = 'tag_26'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_26) AND NOT isinf(tag_26) THEN tag_26 END, (SELECT m FROM s WHERE feature = 'tag_26'))) AS std FROM tr
UNION ALL SELECT 'tag_27' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_27) AND NOT isinf(tag_27) THEN tag_27 END, (SELECT m FROM s WHERE feature = 'tag_27'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_27) AND NOT isinf(tag_27) THEN tag_27 END, (SELECT m FROM s WHERE feature = 'tag_27'))) AS std FROM tr
UNION ALL SELECT 'tag_28' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_28) AND NOT isinf(tag_28) THEN tag_28 END, (SELECT m FROM s WHERE feature = 'tag_28'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_28) AND NOT isinf(tag_28) THEN tag_28 END, (SELECT m FROM s WHERE feature = 'tag_28'))) AS std FROM tr
UNION ALL SELECT 'tag_29' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_29) AND NOT isinf(tag_29) THEN tag_29 END, (SELECT m FROM s WHERE feature = 'tag_29'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_29) AND NOT isinf(tag_29) THEN tag_29 END, (SELECT m FROM s WHERE feature = 'tag_29'))) AS std FROM tr
UNION ALL SELECT 'tag_30' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_30) AND NOT isinf(tag_30) THEN tag_30 END, (SELECT m FROM s WHERE feature = 'tag_30'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_30) AND NOT isinf(tag_30) THEN tag_30 END, (SELECT m FROM s WHERE feature = 'tag_30'))) AS std FROM tr
UNION ALL SELECT 'tag_31' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_31) AND NOT isinf(tag_31) THEN tag_31 END, (SELECT m FROM s WHERE feature = 'tag_31'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_31) AND NOT isinf(tag_31) THEN tag_31 END, (SELECT m FROM s WHERE feature = 'tag_31'))) AS std FROM tr
UNION ALL SELECT 'tag_32' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_32) AND NOT isinf(tag_32) THEN tag_32 END, (SELECT m FROM s WHERE feature = 'tag_32'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_32) AND NOT isinf(tag_32) THEN tag_32 END, (SELECT m FROM s WHERE feature = 'tag_32'))) AS std FROM tr
UNION ALL SELECT 'tag_33' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_33) AND NOT isinf(tag_33) THEN tag_33 END, (SELECT m FROM s WHERE feature = 'tag_33'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_33) AND NOT isinf(tag_33) THEN tag_33 END, (SELECT m FROM s WHERE feature = 'tag_33'))) AS std FROM tr
UNION ALL SELECT 'tag_34' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_34) AND NOT isinf(tag_34) THEN tag_34 END, (SELECT m FROM s WHERE feature = 'tag_34'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_34) AND NOT isinf(tag_34) THEN tag_34 END, (SELECT m FROM s WHERE feature = 'tag_34'))) AS std FROM tr
UNION ALL SELECT 'tag_35' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_35) AND NOT isinf(tag_35) THEN tag_35 END, (SELECT m FROM s WHERE feature = 'tag_35'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_35) AND NOT isinf(tag_35) THEN tag_35 END, (SELECT m FROM s WHERE feature = 'tag_35'))) AS std FROM tr
UNION ALL SELECT 'tag_36' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_36) AND NOT isinf(tag_36) THEN tag_36 END, (SELECT m FROM s WHERE feature = 'tag_36'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_36) AND NOT isinf(tag_36) THEN tag_36 END, (SELECT m FROM s WHERE feature = 'tag_36'))) AS std FROM tr
UNION ALL SELECT 'tag_37' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_37) AND NOT isinf(tag_37) THEN tag_37 END, (SELECT m FROM s WHERE feature = 'tag_37'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_37) AND NOT isinf(tag_37) THEN tag_37 END, (SELECT m FROM s WHERE feature = 'tag_37'))) AS std FROM tr
UNION ALL SELECT 'tag_38' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_38) AND NOT isinf(tag_38) THEN tag_38 END, (SELECT m FROM s WHERE feature = 'tag_38'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_38) AND NOT isinf(tag_38) THEN tag_38 END, (SELECT m FROM s WHERE feature = 'tag_38'))) AS std FROM tr
UNION ALL SELECT 'tag_39' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_39) AND NOT isinf(tag_39) THEN tag_39 END, (SELECT m FROM s WHERE feature = 'tag_39'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_39) AND NOT isinf(tag_39) THEN tag_39 END, (SELECT m FROM s WHERE feature = 'tag_39'))) AS std FROM tr
UNION ALL SELECT 'tag_40' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_40) AND NOT isinf(tag_40) THEN tag_40 END, (SELECT m FROM s WHERE feature = 'tag_40'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_40) AND NOT isinf(tag_40) THEN tag_40 END, (SELECT m FROM s WHERE feature = 'tag_40'))) AS std FROM tr
UNION ALL SELECT 'tag_41' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_41) AND NOT isinf(tag_41) THEN tag_41 END, (SELECT m FROM s WHERE feature = 'tag_41'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_41) AND NOT isinf(tag_41) THEN tag_41 END, (SELECT m FROM s WHERE feature = 'tag_41'))) AS std FROM tr
UNION ALL SELECT 'tag_42' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_42) AND NOT isinf(tag_42) THEN tag_42 END, (SELECT m FROM s WHERE feature = 'tag_42'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_42) AND NOT isinf(tag_42) THEN tag_42 END, (SELECT m FROM s WHERE feature = 'tag_42'))) AS std FROM tr
UNION ALL SELECT 'tag_43' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_43) AND NOT isinf(tag_43) THEN tag_43 END, (SELECT m FROM s WHERE feature = 'tag_43'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_43) AND NOT isinf(tag_43) THEN tag_43 END, (SELECT m FROM s WHERE feature = 'tag_43'))) AS std FROM tr
UNION ALL SELECT 'tag_44' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_44) AND NOT isinf(tag_44) THEN tag_44 END, (SELECT m FROM s WHERE feature = 'tag_44'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_44) AND NOT isinf(tag_44) THEN tag_44 END, (SELECT m FROM s WHERE feature = 'tag_44'))) AS std FROM tr
UNION ALL SELECT 'tag_45' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_45) AND NOT isinf(tag_45) THEN tag_45 END, (SELECT m FROM s WHERE feature = 'tag_45'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_45) AND NOT isinf(tag_45) THEN tag_45 END, (SELECT m FROM s WHERE feature = 'tag_45'))) AS std FROM tr
UNION ALL SELECT 'tag_46' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_46) AND NOT isinf(tag_46) THEN tag_46 END, (SELECT m FROM s WHERE feature = 'tag_46'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_46) AND NOT isinf(tag_46) THEN tag_46 END, (SELECT m FROM s WHERE feature = 'tag_46'))) AS std FROM tr
UNION ALL SELECT 'tag_47' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_47) AND NOT isinf(tag_47) THEN tag_47 END, (SELECT m FROM s WHERE feature = 'tag_47'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_47) AND NOT isinf(tag_47) THEN tag_47 END, (SELECT m FROM s WHERE feature = 'tag_47'))) AS std FROM tr
UNION ALL SELECT 'tag_48' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_48) AND NOT isinf(tag_48) THEN tag_48 END, (SELECT m FROM s WHERE feature = 'tag_48'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_48) AND NOT isinf(tag_48) THEN tag_48 END, (SELECT m FROM s WHERE feature = 'tag_48'))) AS std FROM tr
UNION ALL SELECT 'tag_49' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_49) AND NOT isinf(tag_49) THEN tag_49 END, (SELECT m FROM s WHERE feature = 'tag_49'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_49) AND NOT isinf(tag_49) THEN tag_49 END, (SELECT m FROM s WHERE feature = 'tag_49'))) AS std FROM tr
UNION ALL SELECT 'tag_50' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_50) AND NOT isinf(tag_50) THEN tag_50 END, (SELECT m FROM s WHERE feature = 'tag_50'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_50) AND NOT isinf(tag_50) THEN tag_50 END, (SELECT m FROM s WHERE feature = 'tag_50'))) AS std FROM tr
UNION ALL SELECT 'tag_51' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_51) AND NOT isinf(tag_51) THEN tag_51 END, (SELECT m FROM s WHERE feature = 'tag_51'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_51) AND NOT isinf(tag_51) THEN tag_51 END, (SELECT m FROM s WHERE feature = 'tag_51'))) AS std FROM tr
UNION ALL SELECT 'tag_52' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_52) AND NOT isinf(tag_52) THEN tag_52 END, (SELECT m FROM s WHERE feature = 'tag_52'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_52) AND NOT isinf(tag_52) THEN tag_52 END, (SELECT m FROM s WHERE feature = 'tag_52'))) AS std FROM tr
UNION ALL SELECT 'tag_53' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_53) AND NOT isinf(tag_53) THEN tag_53 END, (SELECT m FROM s WHERE feature = 'tag_53'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_53) AND NOT isinf(tag_53) THEN tag_53 END, (SELECT m FROM s WHERE feature = 'tag_53'))) AS std FROM tr
UNION ALL SELECT 'tag_54' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_54) AND NOT isinf(tag_54) THEN tag_54 END, (SELECT m FROM s WHERE feature = 'tag_54'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_54) AND NOT isinf(tag_54) THEN tag_54 END, (SELECT m FROM s WHERE feature = 'tag_54'))) AS std FROM tr
UNION ALL SELECT 'tag_55' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_55) AND NOT isinf(tag_55) THEN tag_55 END, (SELECT m FROM s WHERE feature = 'tag_55'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_55) AND NOT isinf(tag_55) THEN tag_55 END, (SELECT m FROM s WHERE feature = 'tag_55'))) AS std FROM tr
UNION ALL SELECT 'tag_56' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_56) AND NOT isinf(tag_56) THEN tag_56 END, (SELECT m FROM s WHERE feature = 'tag_56'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_56) AND NOT isinf(tag_56) THEN tag_56 END, (SELECT m FROM s WHERE feature = 'tag_56'))) AS std FROM tr
UNION ALL SELECT 'tag_57' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_57) AND NOT isinf(tag_57) THEN tag_57 END, (SELECT m FROM s WHERE feature = 'tag_57'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_57) AND NOT isinf(tag_57) THEN tag_57 END, (SELECT m FROM s WHERE feature = 'tag_57'))) AS std FROM tr
UNION ALL SELECT 'tag_58' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_58) AND NOT isinf(tag_58) THEN tag_58 END, (SELECT m FROM s WHERE feature = 'tag_58'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_58) AND NOT isinf(tag_58) THEN tag_58 END, (SELECT m FROM s WHERE feature = 'tag_58'))) AS std FROM tr
UNION ALL SELECT 'tag_59' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_59) AND NOT isinf(tag_59) THEN tag_59 END, (SELECT m FROM s WHERE feature = 'tag_59'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_59) AND NOT isinf(tag_59) THEN tag_59 END, (SELECT m FROM s WHERE feature = 'tag_59'))) AS std FROM tr
UNION ALL SELECT 'tag_60' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_60) AND NOT isinf(tag_60) THEN tag_60 END, (SELECT m FROM s WHERE feature = 'tag_60'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_60) AND NOT isinf(tag_60) THEN tag_60 END, (SELECT m FROM s WHERE feature = 'tag_60'))) AS std FROM tr
UNION ALL SELECT 'tag_61' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_61) AND NOT isinf(tag_61) THEN tag_61 END, (SELECT m FROM s WHERE feature = 'tag_61'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_61) AND NOT isinf(tag_61) THEN tag_61 END, (SELECT m FROM s WHERE feature = 'tag_61'))) AS std FROM tr
UNION ALL SELECT 'tag_62' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_62) AND NOT isinf(tag_62) THEN tag_62 END, (SELECT m FROM s WHERE feature = 'tag_62'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_62) AND NOT isinf(tag_62) THEN tag_62 END, (SELECT m FROM s WHERE feature = 'tag_62'))) AS std FROM tr
UNION ALL SELECT 'tag_63' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_63) AND NOT isinf(tag_63) THEN tag_63 END, (SELECT m FROM s WHERE feature = 'tag_63'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_63) AND NOT isinf(tag_63) THEN tag_63 END, (SELECT m FROM s WHERE feature = 'tag_63'))) AS std FROM tr
UNION ALL SELECT 'tag_64' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_64) AND NOT isinf(tag_64) THEN tag_64 END, (SELECT m FROM s WHERE feature = 'tag_64'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_64) AND NOT isinf(tag_64) THEN tag_64 END, (SELECT m FROM s WHERE feature = 'tag_64'))) AS std FROM tr
UNION ALL SELECT 'tag_65' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_65) AND NOT isinf(tag_65) THEN tag_65 END, (SELECT m FROM s WHERE feature = 'tag_65'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_65) AND NOT isinf(tag_65) THEN tag_65 END, (SELECT m FROM s WHERE feature = 'tag_65'))) AS std FROM tr
UNION ALL SELECT 'tag_66' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_66) AND NOT isinf(tag_66) THEN tag_66 END, (SELECT m FROM s WHERE feature = 'tag_66'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_66) AND NOT isinf(tag_66) THEN tag_66 END, (SELECT m FROM s WHERE feature = 'tag_66'))) AS std FROM tr
UNION ALL SELECT 'tag_67' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_67) AND NOT isinf(tag_67) THEN tag_67 END, (SELECT m FROM s WHERE feature = 'tag_67'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_67) AND NOT isinf(tag_67) THEN tag_67 END, (SELECT m FROM s WHERE feature = 'tag_67'))) AS std FROM tr
UNION ALL SELECT 'tag_68' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_68) AND NOT isinf(tag_68) THEN tag_68 END, (SELECT m FROM s WHERE feature = 'tag_68'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_68) AND NOT isinf(tag_68) THEN tag_68 END, (SELECT m FROM s WHERE feature = 'tag_68'))) AS std FROM tr
UNION ALL SELECT 'tag_69' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_69) AND NOT isinf(tag_69) THEN tag_69 END, (SELECT m FROM s WHERE feature = 'tag_69'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_69) AND NOT isinf(tag_69) THEN tag_69 END, (SELECT m FROM s WHERE feature = 'tag_69'))) AS std FROM tr
UNION ALL SELECT 'tag_70' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_70) AND NOT isinf(tag_70) THEN tag_70 END, (SELECT m FROM s WHERE feature = 'tag_70'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_70) AND NOT isinf(tag_70) THEN tag_70 END, (SELECT m FROM s WHERE feature = 'tag_70'))) AS std FROM tr
UNION ALL SELECT 'tag_71' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_71) AND NOT isinf(tag_71) THEN tag_71 END, (SELECT m FROM s WHERE feature = 'tag_71'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_71) AND NOT isinf(tag_71) THEN tag_71 END, (SELECT m FROM s WHERE feature = 'tag_71'))) AS std FROM tr
UNION ALL SELECT 'tag_72' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_72) AND NOT isinf(tag_72) THEN tag_72 END, (SELECT m FROM s WHERE feature = 'tag_72'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_72) AND NOT isinf(tag_72) THEN tag_72 END, (SELECT m FROM s WHERE feature = 'tag_72'))) AS std FROM tr
UNION ALL SELECT 'tag_73' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_73) AND NOT isinf(tag_73) THEN tag_73 END, (SELECT m FROM s WHERE feature = 'tag_73'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_73) AND NOT isinf(tag_73) THEN tag_73 END, (SELECT m FROM s WHERE feature = 'tag_73'))) AS std FROM tr
UNION ALL SELECT 'tag_74' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_74) AND NOT isinf(tag_74) THEN tag_74 END, (SELECT m FROM s WHERE feature = 'tag_74'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_74) AND NOT isinf(tag_74) THEN tag_74 END, (SELECT m FROM s WHERE feature = 'tag_74'))) AS std FROM tr
UNION ALL SELECT 'tag_75' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_75) AND NOT isinf(tag_75) THEN tag_75 END, (SELECT m FROM s WHERE feature = 'tag_75'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_75) AND NOT isinf(tag_75) THEN tag_75 END, (SELECT m FROM s WHERE feature = 'tag_75'))) AS std FROM tr
UNION ALL SELECT 'tag_76' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_76) AND NOT isinf(tag_76) THEN tag_76 END, (SELECT m FROM s WHERE feature = 'tag_76'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_76) AND NOT isinf(tag_76) THEN tag_76 END, (SELECT m FROM s WHERE feature = 'tag_76'))) AS std FROM tr
UNION ALL SELECT 'tag_77' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_77) AND NOT isinf(tag_77) THEN tag_77 END, (SELECT m FROM s WHERE feature = 'tag_77'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_77) AND NOT isinf(tag_77) THEN tag_77 END, (SELECT m FROM s WHERE feature = 'tag_77'))) AS std FROM tr
UNION ALL SELECT 'tag_78' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_78) AND NOT isinf(tag_78) THEN tag_78 END, (SELECT m FROM s WHERE feature = 'tag_78'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_78) AND NOT isinf(tag_78) THEN tag_78 END, (SELECT m FROM s WHERE feature = 'tag_78'))) AS std FROM tr
UNION ALL SELECT 'tag_79' AS feature, avg(coalesce(CASE WHEN NOT isnan(tag_79) AND NOT isinf(tag_79) THEN tag_79 END, (SELECT m FROM s WHERE feature = 'tag_79'))) AS mean, stddev_pop(coalesce(CASE WHEN NOT isnan(tag_79) AND NOT isinf(tag_79) THEN tag_79 END, (SELECT m FROM s WHERE feature = 'tag_79'))) AS std FROM tr),
p AS (SELECT s.feature, round_even(100.0 * k / n, 0) AS missing_pct, s.m FROM s)
SELECT p.feature, p.missing_pct, p.missing_pct <= 75 AS kept,
       CASE WHEN p.missing_pct <= 75 THEN p.m END AS median,
       CASE WHEN p.missing_pct <= 75 THEN f.mean END AS mean,
       CASE WHEN p.missing_pct <= 75 THEN f.std END AS std
FROM p JOIN f USING (feature)
