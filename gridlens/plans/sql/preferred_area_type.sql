-- One reporting level per map code: BZN, then CTA, then CTY, else the latest row's type.
SELECT map_code,
       CASE WHEN bool_or(contains(area_type_code, 'BZN')) THEN 'BZN' WHEN bool_or(contains(area_type_code, 'CTA')) THEN 'CTA'
            WHEN bool_or(contains(area_type_code, 'CTY')) THEN 'CTY' ELSE arg_max(area_type_code, ts) END AS area_type_code
FROM generation_rows GROUP BY 1
