-- The holiday records after each country and year has taken its latest usable fetch.
WITH answers AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS items
    FROM holiday_feed
), latest AS (
    SELECT * FROM answers
    WHERE list_bool_and(list_transform(
        items, lambda item: list_has_all(json_keys(item), ['date', 'localName'])
    ))
    QUALIFY row_number() OVER (
        PARTITION BY country_code, feed_year ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT country_code, feed_year,
    item ->> '$.date' AS holiday_date,
    item ->> '$.localName' AS local_name,
    item ->> '$.name' AS english_name,
    try_cast(item -> '$.fixed' AS BOOLEAN) AS is_fixed,
    try_cast(item -> '$.global' AS BOOLEAN) AS is_global,
    try_cast(item -> '$.counties' AS VARCHAR[]) AS counties,
    try_cast(item -> '$.launchYear' AS INTEGER) AS launch_year,
    try_cast(item -> '$.types' AS VARCHAR[]) AS holiday_types
FROM (SELECT country_code, feed_year, unnest(items) AS item FROM latest)
UNION ALL BY NAME
SELECT * FROM holidays ANTI JOIN latest USING (country_code, feed_year)
