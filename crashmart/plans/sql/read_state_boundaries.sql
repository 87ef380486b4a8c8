WITH collections AS (
    SELECT file_name, IF(json_valid(content), content, '{}') AS document FROM boundary_files
), listed AS (
    SELECT file_name, json_extract(document, '$.features[*]') AS features
    FROM collections WHERE (document ->> 'type') = 'FeatureCollection'
), features AS (
    SELECT file_name, generate_subscripts(features, 1)::INTEGER AS feature_no, unnest(features) AS feature FROM listed
)
SELECT file_name, feature_no,
       feature ->> '$.properties.STE_CODE21' AS ste_code21,
       feature ->> '$.properties.STE_NAME21' AS ste_name21,
       feature ->> '$.properties.CHG_FLAG21' AS chg_flag21,
       feature ->> '$.properties.CHG_LBL21' AS chg_lbl21,
       feature ->> '$.properties.AUS_CODE21' AS aus_code21,
       feature ->> '$.properties.AUS_NAME21' AS aus_name21,
       TRY_CAST(feature ->> '$.properties.AREASQKM21' AS DOUBLE) AS areasqkm21,
       feature ->> '$.properties.LOCI_URI21' AS loci_uri21,
       feature ->> '$.geometry.type' AS geometry_type,
       CASE geometry_type WHEN 'Polygon' THEN len(json_extract(feature, '$.geometry.coordinates[*][*]'))
                          WHEN 'MultiPolygon' THEN len(json_extract(feature, '$.geometry.coordinates[*][*][*]'))
                          ELSE 0 END AS point_count,
       feature ->> '$.geometry' AS geometry
FROM features
