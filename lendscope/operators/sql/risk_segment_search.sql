, people AS (
    SELECT a.*, b.late_payment_band FROM applicants a JOIN banded_profile b USING (application_id)
),
parts AS (
    SELECT application_id, is_default, name || '=' || value AS part
    FROM (SELECT application_id, is_default, age_band, contract_type, education, family_status, housing_type, income_band,
                 income_type, late_payment_band, CAST(region_rating AS VARCHAR) AS region_rating FROM people)
    UNPIVOT (value FOR name IN (age_band, contract_type, education, family_status, housing_type, income_band, income_type,
                                late_payment_band, region_rating))
),
segments AS (
    SELECT part AS p1, NULL AS p2, NULL AS p3, count(*) AS n, sum(is_default) AS d FROM parts GROUP BY ALL
    UNION ALL
    SELECT a.part, b.part, NULL, count(*), sum(a.is_default)
    FROM parts a JOIN parts b ON a.application_id = b.application_id AND a.part < b.part GROUP BY ALL
    UNION ALL
    SELECT a.part, b.part, c.part, count(*), sum(a.is_default)
    FROM parts a JOIN parts b ON a.application_id = b.application_id AND a.part < b.part
    JOIN parts c ON a.application_id = c.application_id AND b.part < c.part GROUP BY ALL
),
listed AS (SELECT list_filter([p1, p2, p3], lambda p: p IS NOT NULL) AS parts, n, d FROM segments),
everyone AS (SELECT count(*) AS n, sum(is_default) AS d FROM people),
large AS (SELECT l.*, e.n AS all_n, e.d AS all_d FROM listed l, everyone e WHERE 100 * l.n >= e.n)
SELECT array_to_string(parts, ' & ') AS segment, n AS applications, CAST(d AS BIGINT) AS defaults,
       CAST(d AS DOUBLE) / n AS default_rate, (CAST(d AS DOUBLE) / n) / (CAST(all_d AS DOUBLE) / all_n) AS lift
FROM large s
WHERE d > 0 AND 2 * d * all_n >= 3 * all_d * n
  AND NOT EXISTS (SELECT 1 FROM large b WHERE len(b.parts) < len(s.parts) AND list_has_all(s.parts, b.parts) AND s.d * b.n <= b.d * s.n)
