-- Names held by two or more badges across both rosters.
WITH b AS (
    SELECT name, badge_id, 1 AS s, 0 AS t FROM students
    UNION ALL SELECT name, badge_id, 0, 1 FROM teachers
), per_badge AS (SELECT name, badge_id, max(s) AS s, max(t) AS t FROM b GROUP BY name, badge_id)
SELECT name, count(*) AS badges, CAST(sum(s) AS BIGINT) AS students, CAST(sum(t) AS BIGINT) AS teachers
FROM per_badge GROUP BY name HAVING count(*) >= 2
