SELECT
    run_name, call.tool_name,
    count(*) AS call_count,
    count(DISTINCT answer_id) AS answer_count,
    count(*) FILTER (call.failed) AS failed_calls,
    sum(call.tokens)::BIGINT AS total_tokens,
    avg(call.latency_ms) AS avg_latency_ms,
    max(call.latency_ms) AS max_latency_ms
FROM (SELECT *, unnest(tool_calls) AS call FROM eval_answers)
GROUP BY ALL
