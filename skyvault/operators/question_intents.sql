-- Keyword intent and route id per analyst question (first matching intent wins).
WITH q AS (
    SELECT question_id, lower(question_text) AS t,
           upper(nullif(regexp_extract(question_text, '(^|[^[:alnum:]_])([Rr][0-9]{3})($|[^[:alnum:]_])', 2), '')) AS rid
    FROM analyst_questions),
i AS (
    SELECT question_id, rid,
           CASE WHEN t LIKE '%budget%' OR t LIKE '%allocation%' OR t LIKE '%invest%' OR t LIKE '%next quarter%'
                     OR t LIKE '%trimestre%' OR t LIKE '%deserve more%' THEN 'BUDGET'
                WHEN t LIKE '%at risk%' OR t LIKE '%risque%' OR t LIKE '%retention%' OR t LIKE '%inactive%'
                     OR t LIKE '%inactif%' OR t LIKE '%churn%' THEN 'AT_RISK'
                WHEN (t LIKE '%complaint%' OR t LIKE '%plainte%' OR t LIKE '%satisfaction%' OR t LIKE '%sentiment%'
                      OR t LIKE '%quality%' OR t LIKE '%qualite%' OR t LIKE '%qualité%' OR t LIKE '%driver%'
                      OR t LIKE '%driving%' OR t LIKE '%why%' OR t LIKE '%pourquoi%')
                     AND (t LIKE '%route%' OR rid IS NOT NULL) THEN 'ROUTE_SENTIMENT'
                WHEN t LIKE '%all routes%' OR t LIKE '%toutes les routes%' OR t LIKE '%route performance%'
                     OR t LIKE '%performance des routes%' OR t LIKE '%classement%' THEN 'ROUTE_RANKING'
           END AS intent
    FROM q)
SELECT question_id, intent,
       CASE WHEN intent = 'ROUTE_SENTIMENT' THEN coalesce(rid, 'R001') ELSE rid END AS route_id,
       CASE WHEN intent = 'AT_RISK' THEN 10 END AS at_risk_limit
FROM i
