-- Calls of both channels per loan and local day, where one was out of hours or there were more than three.
WITH calls AS (
    SELECT loan_id, call_time AS call_at, 'ai' AS channel FROM {parse_voice_calls}
    UNION ALL
    SELECT loan_id, call_start_time, 'manual' FROM {parse_agent_calls}
)
SELECT loan_id, CAST(call_at AS DATE) AS call_date, count(*) FILTER (WHERE channel = 'ai') AS ai_calls, count(*) FILTER (WHERE channel = 'manual') AS manual_calls,
       count(*) FILTER (WHERE CAST(call_at AS TIME) < TIME '08:00' OR CAST(call_at AS TIME) >= TIME '19:00') AS calls_outside,
       min(call_at) AS first_call, max(call_at) AS last_call
FROM calls WHERE loan_id IS NOT NULL AND call_at IS NOT NULL
GROUP BY ALL HAVING calls_outside > 0 OR ai_calls + manual_calls > 3
