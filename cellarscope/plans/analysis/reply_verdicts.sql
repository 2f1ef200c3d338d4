-- Each reply with its text, and its verdict if the JSON between the outermost braces names a phase.
WITH spans AS (
  SELECT * EXCLUDE (content), list_filter(content, lambda block: block.type = 'text')[1].text AS text,
         try_cast(regexp_extract(text, '(?s)\{.*\}') AS JSON) AS span,
         if(json_type(span, '$.phase') = 'VARCHAR', span, NULL) AS verdict
  FROM model_replies
)
SELECT *, verdict ->> 'phase' AS phase,
       if(json_type(verdict, '$.reasoning') = 'VARCHAR', verdict ->> 'reasoning', NULL) AS reasoning,
       nullif(if(json_type(verdict, '$.next_phase') = 'VARCHAR', verdict ->> 'next_phase', NULL), phase)
         AS next_phase,
       coalesce(json_extract(verdict, '$.approaching_transition')::VARCHAR = 'true', false) AS says_approaching,
       if(json_type(verdict, '$.recommended_pill_temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          (verdict ->> 'recommended_pill_temp_c')::DOUBLE, NULL) AS goal_c
FROM spans
