-- Reply text and token counts from the JSON bodies of both backend shapes.
WITH j AS (
  SELECT request_id, backend, body,
         body IS NOT NULL AND json_valid(body) AS ok
  FROM model_requests)
SELECT request_id, backend,
  CASE WHEN NOT ok THEN NULL
       WHEN backend = 'lmstudio' THEN json_extract_string(body, '$.choices[0].message.content')
       WHEN json_exists(body, '$.response') THEN json_extract_string(body, '$.response')
       ELSE '' END AS reply_text,
  CASE WHEN NOT ok THEN 0
       WHEN backend = 'lmstudio' THEN coalesce(TRY_CAST(json_extract_string(body, '$.usage.prompt_tokens') AS BIGINT), 0)
       ELSE coalesce(TRY_CAST(json_extract_string(body, '$.prompt_eval_count') AS BIGINT), 0) END AS tokens_in,
  CASE WHEN NOT ok THEN 0
       WHEN backend = 'lmstudio' THEN coalesce(TRY_CAST(json_extract_string(body, '$.usage.completion_tokens') AS BIGINT), 0)
       ELSE coalesce(TRY_CAST(json_extract_string(body, '$.eval_count') AS BIGINT), 0) END AS tokens_out
FROM j
