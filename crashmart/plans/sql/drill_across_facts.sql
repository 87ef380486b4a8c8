WITH crashes AS (
    SELECT struct_pack(year, state, speed_category, bus_involvement, crash_type) AS cell,
           count(*) AS crashes, sum(number_fatalities)::BIGINT AS reported_deaths
    FROM $crash_star GROUP BY ALL
), people AS (
    SELECT struct_pack(year, state, speed_category, bus_involvement, crash_type) AS cell, count(*) AS listed_deaths
    FROM $person_star GROUP BY ALL
)
SELECT unnest(coalesce(c.cell, p.cell)), crashes, reported_deaths, listed_deaths
FROM crashes c FULL JOIN people p ON c.cell IS NOT DISTINCT FROM p.cell
