-- NULL, NaN and infinite cells per double column of the sensor tables.
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(nans AS BIGINT) AS nans,
       CAST(infs AS BIGINT) AS infs
FROM (SELECT 'tag_readings' AS table_name, 'tag_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_1)) AS nans, count(*) FILTER (WHERE isinf(tag_1)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_2)) AS nans, count(*) FILTER (WHERE isinf(tag_2)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_3)) AS nans, count(*) FILTER (WHERE isinf(tag_3)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_4)) AS nans, count(*) FILTER (WHERE isinf(tag_4)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_5)) AS nans, count(*) FILTER (WHERE isinf(tag_5)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_6' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_6 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_6)) AS nans, count(*) FILTER (WHERE isinf(tag_6)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_7' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_7 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_7)) AS nans, count(*) FILTER (WHERE isinf(tag_7)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_8' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_8 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_8)) AS nans, count(*) FILTER (WHERE isinf(tag_8)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_9' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_9 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_9)) AS nans, count(*) FILTER (WHERE isinf(tag_9)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_10)) AS nans, count(*) FILTER (WHERE isinf(tag_10)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_11' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_11 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_11)) AS nans, count(*) FILTER (WHERE isinf(tag_11)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_12' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_12 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_12)) AS nans, count(*) FILTER (WHERE isinf(tag_12)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_13' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_13 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_13)) AS nans, count(*) FILTER (WHERE isinf(tag_13)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_14' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_14 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_14)) AS nans, count(*) FILTER (WHERE isinf(tag_14)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_15' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_15 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_15)) AS nans, count(*) FILTER (WHERE isinf(tag_15)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_16' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_16 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_16)) AS nans, count(*) FILTER (WHERE isinf(tag_16)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_17' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_17 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_17)) AS nans, count(*) FILTER (WHERE isinf(tag_17)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_18' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_18 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_18)) AS nans, count(*) FILTER (WHERE isinf(tag_18)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_19' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_19 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_19)) AS nans, count(*) FILTER (WHERE isinf(tag_19)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_20' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_20 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_20)) AS nans, count(*) FILTER (WHERE isinf(tag_20)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_21' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_21 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_21)) AS nans, count(*) FILTER (WHERE isinf(tag_21)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_22' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_22 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_22)) AS nans, count(*) FILTER (WHERE isinf(tag_22)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_23' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_23 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_23)) AS nans, count(*) FILTER (WHERE isinf(tag_23)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_24' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_24 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_24)) AS nans, count(*) FILTER (WHERE isinf(tag_24)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_25' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_25 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_25)) AS nans, count(*) FILTER (WHERE isinf(tag_25)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_26' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_26 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_26)) AS nans, count(*) FILTER (WHERE isinf(tag_26)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_27' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_27 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_27)) AS nans, count(*) FILTER (WHERE isinf(tag_27)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_28' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_28 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_28)) AS nans, count(*) FILTER (WHERE isinf(tag_28)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_29' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_29 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_29)) AS nans, count(*) FILTER (WHERE isinf(tag_29)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_30' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_30 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_30)) AS nans, count(*) FILTER (WHERE isinf(tag_30)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_31' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_31 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_31)) AS nans, count(*) FILTER (WHERE isinf(tag_31)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_32' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_32 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_32)) AS nans, count(*) FILTER (WHERE isinf(tag_32)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_33' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_33 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_33)) AS nans, count(*) FILTER (WHERE isinf(tag_33)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_34' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_34 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_34)) AS nans, count(*) FILTER (WHERE isinf(tag_34)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_35' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_35 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_35)) AS nans, count(*) FILTER (WHERE isinf(tag_35)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_36' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_36 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_36)) AS nans, count(*) FILTER (WHERE isinf(tag_36)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_37' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_37 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_37)) AS nans, count(*) FILTER (WHERE isinf(tag_37)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_38' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_38 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_38)) AS nans, count(*) FILTER (WHERE isinf(tag_38)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_39' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_39 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_39)) AS nans, count(*) FILTER (WHERE isinf(tag_39)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_40' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_40 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_40)) AS nans, count(*) FILTER (WHERE isinf(tag_40)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_41' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_41 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_41)) AS nans, count(*) FILTER (WHERE isinf(tag_41)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_42' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_42 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_42)) AS nans, count(*) FILTER (WHERE isinf(tag_42)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_43' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_43 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_43)) AS nans, count(*) FILTER (WHERE isinf(tag_43)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_44' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_44 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_44)) AS nans, count(*) FILTER (WHERE isinf(tag_44)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_45' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_45 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_45)) AS nans, count(*) FILTER (WHERE isinf(tag_45)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_46' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_46 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_46)) AS nans, count(*) FILTER (WHERE isinf(tag_46)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_47' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_47 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_47)) AS nans, count(*) FILTER (WHERE isinf(tag_47)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_48' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_48 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_48)) AS nans, count(*) FILTER (WHERE isinf(tag_48)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_49' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_49 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_49)) AS nans, count(*) FILTER (WHERE isinf(tag_49)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_50' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_50 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_50)) AS nans, count(*) FILTER (WHERE isinf(tag_50)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_51' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_51 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_51)) AS nans, count(*) FILTER (WHERE isinf(tag_51)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_52' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_52 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_52)) AS nans, count(*) FILTER (WHERE isinf(tag_52)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_53' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_53 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_53)) AS nans, count(*) FILTER (WHERE isinf(tag_53)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_54' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_54 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_54)) AS nans, count(*) FILTER (WHERE isinf(tag_54)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_55' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_55 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_55)) AS nans, count(*) FILTER (WHERE isinf(tag_55)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_56' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_56 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_56)) AS nans, count(*) FILTER (WHERE isinf(tag_56)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_57' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_57 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_57)) AS nans, count(*) FILTER (WHERE isinf(tag_57)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_58' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_58 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_58)) AS nans, count(*) FILTER (WHERE isinf(tag_58)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_59' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_59 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_59)) AS nans, count(*) FILTER (WHERE isinf(tag_59)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_60' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_60 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_60)) AS nans, count(*) FILTER (WHERE isinf(tag_60)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_61' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_61 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_61)) AS nans, count(*) FILTER (WHERE isinf(tag_61)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_62' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_62 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_62)) AS nans, count(*) FILTER (WHERE isinf(tag_62)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_63' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_63 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_63)) AS nans, count(*) FILTER (WHERE isinf(tag_63)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_64' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_64 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_64)) AS nans, count(*) FILTER (WHERE isinf(tag_64)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_65' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_65 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_65)) AS nans, count(*) FILTER (WHERE isinf(tag_65)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_66' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_66 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_66)) AS nans, count(*) FILTER (WHERE isinf(tag_66)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_67' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_67 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_67)) AS nans, count(*) FILTER (WHERE isinf(tag_67)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_68' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_68 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_68)) AS nans, count(*) FILTER (WHERE isinf(tag_68)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_69' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_69 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_69)) AS nans, count(*) FILTER (WHERE isinf(tag_69)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_70' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_70 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_70)) AS nans, count(*) FILTER (WHERE isinf(tag_70)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_71' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_71 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_71)) AS nans, count(*) FILTER (WHERE isinf(tag_71)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_72' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_72 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_72)) AS nans, count(*) FILTER (WHERE isinf(tag_72)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_73' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_73 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_73)) AS nans, count(*) FILTER (WHERE isinf(tag_73)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_74' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_74 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_74)) AS nans, count(*) FILTER (WHERE isinf(tag_74)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_75' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_75 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_75)) AS nans, count(*) FILTER (WHERE isinf(tag_75)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_76' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_76 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_76)) AS nans, count(*) FILTER (WHERE isinf(tag_76)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_77' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_77 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_77)) AS nans, count(*) FILTER (WHERE isinf(tag_77)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_78' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_78 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_78)) AS nans, count(*) FILTER (WHERE isinf(tag_78)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'tag_79' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_79 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_79)) AS nans, count(*) FILTER (WHERE isinf(tag_79)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'target1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE target1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(target1)) AS nans, count(*) FILTER (WHERE isinf(target1)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'target2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE target2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(target2)) AS nans, count(*) FILTER (WHERE isinf(target2)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'target3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE target3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(target3)) AS nans, count(*) FILTER (WHERE isinf(target3)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings' AS table_name, 'target4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE target4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(target4)) AS nans, count(*) FILTER (WHERE isinf(target4)) AS infs FROM tag_readings
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_1)) AS nans, count(*) FILTER (WHERE isinf(tag_1)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_2)) AS nans, count(*) FILTER (WHERE isinf(tag_2)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_3)) AS nans, count(*) FILTER (WHERE isinf(tag_3)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_4)) AS nans, count(*) FILTER (WHERE isinf(tag_4)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_5)) AS nans, count(*) FILTER (WHERE isinf(tag_5)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_6' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_6 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_6)) AS nans, count(*) FILTER (WHERE isinf(tag_6)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_7' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_7 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_7)) AS nans, count(*) FILTER (WHERE isinf(tag_7)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_8' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_8 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_8)) AS nans, count(*) FILTER (WHERE isinf(tag_8)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_9' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_9 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_9)) AS nans, count(*) FILTER (WHERE isinf(tag_9)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_10)) AS nans, count(*) FILTER (WHERE isinf(tag_10)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_11' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_11 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_11)) AS nans, count(*) FILTER (WHERE isinf(tag_11)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_12' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_12 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_12)) AS nans, count(*) FILTER (WHERE isinf(tag_12)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_13' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_13 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_13)) AS nans, count(*) FILTER (WHERE isinf(tag_13)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_14' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_14 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_14)) AS nans, count(*) FILTER (WHERE isinf(tag_14)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_15' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_15 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_15)) AS nans, count(*) FILTER (WHERE isinf(tag_15)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_16' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_16 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_16)) AS nans, count(*) FILTER (WHERE isinf(tag_16)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_17' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_17 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_17)) AS nans, count(*) FILTER (WHERE isinf(tag_17)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_18' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_18 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_18)) AS nans, count(*) FILTER (WHERE isinf(tag_18)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_19' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_19 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_19)) AS nans, count(*) FILTER (WHERE isinf(tag_19)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_20' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_20 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_20)) AS nans, count(*) FILTER (WHERE isinf(tag_20)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_21' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_21 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_21)) AS nans, count(*) FILTER (WHERE isinf(tag_21)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_22' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_22 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_22)) AS nans, count(*) FILTER (WHERE isinf(tag_22)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_23' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_23 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_23)) AS nans, count(*) FILTER (WHERE isinf(tag_23)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_24' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_24 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_24)) AS nans, count(*) FILTER (WHERE isinf(tag_24)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_25' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_25 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_25)) AS nans, count(*) FILTER (WHERE isinf(tag_25)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_26' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_26 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_26)) AS nans, count(*) FILTER (WHERE isinf(tag_26)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_27' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_27 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_27)) AS nans, count(*) FILTER (WHERE isinf(tag_27)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_28' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_28 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_28)) AS nans, count(*) FILTER (WHERE isinf(tag_28)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_29' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_29 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_29)) AS nans, count(*) FILTER (WHERE isinf(tag_29)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_30' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_30 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_30)) AS nans, count(*) FILTER (WHERE isinf(tag_30)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_31' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_31 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_31)) AS nans, count(*) FILTER (WHERE isinf(tag_31)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_32' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_32 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_32)) AS nans, count(*) FILTER (WHERE isinf(tag_32)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_33' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_33 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_33)) AS nans, count(*) FILTER (WHERE isinf(tag_33)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_34' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_34 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_34)) AS nans, count(*) FILTER (WHERE isinf(tag_34)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_35' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_35 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_35)) AS nans, count(*) FILTER (WHERE isinf(tag_35)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_36' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_36 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_36)) AS nans, count(*) FILTER (WHERE isinf(tag_36)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_37' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_37 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_37)) AS nans, count(*) FILTER (WHERE isinf(tag_37)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_38' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_38 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_38)) AS nans, count(*) FILTER (WHERE isinf(tag_38)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_39' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_39 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_39)) AS nans, count(*) FILTER (WHERE isinf(tag_39)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_40' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_40 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_40)) AS nans, count(*) FILTER (WHERE isinf(tag_40)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_41' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_41 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_41)) AS nans, count(*) FILTER (WHERE isinf(tag_41)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_42' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_42 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_42)) AS nans, count(*) FILTER (WHERE isinf(tag_42)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_43' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_43 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_43)) AS nans, count(*) FILTER (WHERE isinf(tag_43)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_44' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_44 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_44)) AS nans, count(*) FILTER (WHERE isinf(tag_44)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_45' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_45 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_45)) AS nans, count(*) FILTER (WHERE isinf(tag_45)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_46' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_46 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_46)) AS nans, count(*) FILTER (WHERE isinf(tag_46)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_47' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_47 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_47)) AS nans, count(*) FILTER (WHERE isinf(tag_47)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_48' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_48 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_48)) AS nans, count(*) FILTER (WHERE isinf(tag_48)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_49' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_49 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_49)) AS nans, count(*) FILTER (WHERE isinf(tag_49)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_50' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_50 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_50)) AS nans, count(*) FILTER (WHERE isinf(tag_50)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_51' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_51 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_51)) AS nans, count(*) FILTER (WHERE isinf(tag_51)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_52' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_52 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_52)) AS nans, count(*) FILTER (WHERE isinf(tag_52)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_53' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_53 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_53)) AS nans, count(*) FILTER (WHERE isinf(tag_53)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_54' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_54 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_54)) AS nans, count(*) FILTER (WHERE isinf(tag_54)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_55' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_55 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_55)) AS nans, count(*) FILTER (WHERE isinf(tag_55)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_56' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_56 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_56)) AS nans, count(*) FILTER (WHERE isinf(tag_56)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_57' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_57 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_57)) AS nans, count(*) FILTER (WHERE isinf(tag_57)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_58' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_58 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_58)) AS nans, count(*) FILTER (WHERE isinf(tag_58)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_59' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_59 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_59)) AS nans, count(*) FILTER (WHERE isinf(tag_59)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_60' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_60 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_60)) AS nans, count(*) FILTER (WHERE isinf(tag_60)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_61' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_61 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_61)) AS nans, count(*) FILTER (WHERE isinf(tag_61)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_62' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_62 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_62)) AS nans, count(*) FILTER (WHERE isinf(tag_62)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_63' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_63 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_63)) AS nans, count(*) FILTER (WHERE isinf(tag_63)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_64' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_64 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_64)) AS nans, count(*) FILTER (WHERE isinf(tag_64)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_65' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_65 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_65)) AS nans, count(*) FILTER (WHERE isinf(tag_65)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_66' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_66 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_66)) AS nans, count(*) FILTER (WHERE isinf(tag_66)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_67' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_67 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_67)) AS nans, count(*) FILTER (WHERE isinf(tag_67)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_68' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_68 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_68)) AS nans, count(*) FILTER (WHERE isinf(tag_68)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_69' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_69 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_69)) AS nans, count(*) FILTER (WHERE isinf(tag_69)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_70' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_70 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_70)) AS nans, count(*) FILTER (WHERE isinf(tag_70)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_71' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_71 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_71)) AS nans, count(*) FILTER (WHERE isinf(tag_71)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_72' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_72 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_72)) AS nans, count(*) FILTER (WHERE isinf(tag_72)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_73' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_73 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_73)) AS nans, count(*) FILTER (WHERE isinf(tag_73)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_74' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_74 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_74)) AS nans, count(*) FILTER (WHERE isinf(tag_74)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_75' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_75 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_75)) AS nans, count(*) FILTER (WHERE isinf(tag_75)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_76' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_76 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_76)) AS nans, count(*) FILTER (WHERE isinf(tag_76)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_77' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_77 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_77)) AS nans, count(*) FILTER (WHERE isinf(tag_77)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_78' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_78 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_78)) AS nans, count(*) FILTER (WHERE isinf(tag_78)) AS infs FROM tag_readings_new
UNION ALL SELECT 'tag_readings_new' AS table_name, 'tag_79' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tag_79 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tag_79)) AS nans, count(*) FILTER (WHERE isinf(tag_79)) AS infs FROM tag_readings_new)
