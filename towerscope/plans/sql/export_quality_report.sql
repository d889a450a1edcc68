SELECT 'radio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "radio" IS NULL) AS nulls,
       NULL::BIGINT AS zeros, count(DISTINCT "radio") AS distinct_values FROM cell_export
UNION ALL
SELECT 'mcc' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "mcc" IS NULL) AS nulls,
       count(*) FILTER (WHERE "mcc" = 0) AS zeros, count(DISTINCT "mcc") AS distinct_values FROM cell_export
UNION ALL
SELECT 'net' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "net" IS NULL) AS nulls,
       count(*) FILTER (WHERE "net" = 0) AS zeros, count(DISTINCT "net") AS distinct_values FROM cell_export
UNION ALL
SELECT 'area' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "area" IS NULL) AS nulls,
       count(*) FILTER (WHERE "area" = 0) AS zeros, count(DISTINCT "area") AS distinct_values FROM cell_export
UNION ALL
SELECT 'cell' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cell" IS NULL) AS nulls,
       count(*) FILTER (WHERE "cell" = 0) AS zeros, count(DISTINCT "cell") AS distinct_values FROM cell_export
UNION ALL
SELECT 'unit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "unit" IS NULL) AS nulls,
       count(*) FILTER (WHERE "unit" = 0) AS zeros, count(DISTINCT "unit") AS distinct_values FROM cell_export
UNION ALL
SELECT 'lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lon" IS NULL) AS nulls,
       count(*) FILTER (WHERE "lon" = 0) AS zeros, count(DISTINCT "lon") AS distinct_values FROM cell_export
UNION ALL
SELECT 'lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lat" IS NULL) AS nulls,
       count(*) FILTER (WHERE "lat" = 0) AS zeros, count(DISTINCT "lat") AS distinct_values FROM cell_export
UNION ALL
SELECT 'range' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "range" IS NULL) AS nulls,
       count(*) FILTER (WHERE "range" = 0) AS zeros, count(DISTINCT "range") AS distinct_values FROM cell_export
UNION ALL
SELECT 'samples' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "samples" IS NULL) AS nulls,
       count(*) FILTER (WHERE "samples" = 0) AS zeros, count(DISTINCT "samples") AS distinct_values FROM cell_export
UNION ALL
SELECT 'changeable' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "changeable" IS NULL) AS nulls,
       count(*) FILTER (WHERE "changeable" = 0) AS zeros, count(DISTINCT "changeable") AS distinct_values FROM cell_export
UNION ALL
SELECT 'created' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "created" IS NULL) AS nulls,
       count(*) FILTER (WHERE "created" = 0) AS zeros, count(DISTINCT "created") AS distinct_values FROM cell_export
UNION ALL
SELECT 'updated' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "updated" IS NULL) AS nulls,
       count(*) FILTER (WHERE "updated" = 0) AS zeros, count(DISTINCT "updated") AS distinct_values FROM cell_export
UNION ALL
SELECT 'averageSignal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "averageSignal" IS NULL) AS nulls,
       count(*) FILTER (WHERE "averageSignal" = 0) AS zeros, count(DISTINCT "averageSignal") AS distinct_values FROM cell_export
