-- Requests, tokens and failed replies per day, backend and model.
WITH u AS ({replies})
SELECT CAST(m.sent_at AS DATE) AS day, m.backend, m.model, count(*) AS requests,
  sum(u.tokens_in)::BIGINT AS tokens_in, sum(u.tokens_out)::BIGINT AS tokens_out,
  count(*) FILTER (WHERE u.reply_text IS NULL OR u.reply_text = '') AS failed_replies
FROM model_requests m JOIN u USING (request_id)
GROUP BY 1, 2, 3
