WITH visits AS (
    SELECT DISTINCT session_id, visitor_id, session_start, Revenue, ProductRelated FROM web_sessions
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY session_start, session_id) AS visit FROM visits
), bought AS (
    SELECT visitor_id, min(visit) AS visit FROM numbered WHERE Revenue GROUP BY visitor_id
)
SELECT
    n.visitor_id,
    count(*) AS visits,
    sum(n.ProductRelated)::BIGINT AS product_views,
    min(n.session_start) AS first_visit,
    max(n.session_id) FILTER (n.visit = b.visit) AS purchase_session_id,
    max(n.session_start) AS purchased_at
FROM numbered n JOIN bought b ON n.visitor_id = b.visitor_id AND n.visit <= b.visit
GROUP BY n.visitor_id
