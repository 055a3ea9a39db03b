-- Cost of every request under every price plan.
WITH u AS ({replies})
SELECT u.request_id, p.plan, u.tokens_in, u.tokens_out, u.tokens_in + u.tokens_out AS total_tokens,
  CASE WHEN p.price_in_per_m IS NOT NULL AND p.price_out_per_m IS NOT NULL
       THEN u.tokens_in / 1000000.0 * p.price_in_per_m + u.tokens_out / 1000000.0 * p.price_out_per_m END AS cost_usd
FROM u, token_prices p
