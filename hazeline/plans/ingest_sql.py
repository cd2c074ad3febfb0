"""SQL equivalents of the ingest jobs that do not require an HTML parser."""

REPORT_CALENDAR = """
WITH calendar AS (
    SELECT network, day::DATE AS day, 'https://aire.example/' || network || '/horario?dia=' || day::DATE AS url
    FROM (SELECT DISTINCT network FROM report_pages),
         generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day))
SELECT calendar.network, day, url, count(page_id) AS n_fetches,
       CASE WHEN count(page_id) = 0 THEN 'missing' WHEN count(html) = 0 THEN 'failed' ELSE 'stored' END AS status
FROM calendar LEFT JOIN report_pages USING (url) GROUP BY ALL"""

VALIDATED_LINES = r"""
WITH split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){4}') AS has_four,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM csv_lines WHERE line NOT IN ('', 'fecha_hora,estacion,contaminante,valor')),
typed AS (
    SELECT *, if(regexp_full_match(fields[1], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
                 try_cast(fields[1] AS TIMESTAMP), NULL) AS moment,
           if(regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(fields[4] AS DOUBLE), NULL) AS number
    FROM split)
SELECT file_name, line_no,
       CASE WHEN NOT has_four THEN 'bad_fields' WHEN moment IS NULL THEN 'bad_time'
            WHEN '' IN (fields[2], fields[3]) THEN 'no_name'
            WHEN fields[4] IN ('', 'NaN') OR isfinite(number) THEN 'ok' ELSE 'bad_value' END AS status,
       if(status = 'ok', moment, NULL) AS ts, if(status = 'ok', fields[2], NULL) AS station,
       if(status = 'ok', fields[3], NULL) AS pollutant, if(status = 'ok', number, NULL) AS value
FROM typed"""


def _split_fields_sql(separator: str) -> str:
    return rf"""if(regexp_full_match(line || '{separator}',
                          '(("([^"]|"")*"|[^"{separator}][^{separator}]*|){separator}){{4}}'),
        list_transform(regexp_extract_all(line || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
                       lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)), NULL)"""


RETRIED_LINES = rf"""
WITH split AS (
    SELECT file_name, line_no, status AS old_status, coalesce({_split_fields_sql(",")}, {_split_fields_sql(";")}) AS fields
    FROM ({VALIDATED_LINES}) JOIN csv_lines USING (file_name, line_no) WHERE status <> 'ok'),
rewritten AS (
    SELECT *, replace(fields[4], ',', '.') AS digits,
           if(regexp_full_match(fields[1], '\d\d/\d\d/\d{{4}} \d\d:\d\d(:\d\d)?'),
              regexp_replace(fields[1] || ':00', '(..)/(..)/(....) (.{{8}}).*', '\3-\2-\1 \4'), fields[1]) AS iso
    FROM split),
typed AS (
    SELECT *, if(regexp_full_match(iso, '\d{{4}}-\d\d-\d\d[T ](([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)'),
                 try_cast(iso AS TIMESTAMP), NULL) AS moment,
           if(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(digits AS DOUBLE), NULL) AS number
    FROM rewritten)
SELECT file_name, line_no, old_status,
       CASE WHEN fields IS NULL THEN 'bad_fields' WHEN moment IS NULL THEN 'bad_time'
            WHEN '' IN (fields[2], fields[3]) THEN 'no_name'
            WHEN fields[4] IN ('', 'NaN', '----', 'sin dato') OR isfinite(number) THEN 'ok'
            ELSE 'bad_value' END AS status,
       if(status = 'ok', moment, NULL) AS ts, if(status = 'ok', fields[2], NULL) AS station,
       if(status = 'ok', fields[3], NULL) AS pollutant, if(status = 'ok', number, NULL) AS value
FROM typed"""
