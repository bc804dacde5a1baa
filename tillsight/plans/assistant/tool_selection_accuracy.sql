WITH wanted AS (
    SELECT question_id, tool_name, count(*) AS n
    FROM (
        SELECT question_id, trim(unnest(string_split(expected_tools, ',')), ' ') AS tool_name
        FROM eval_questions
    )
    WHERE tool_name <> '' GROUP BY ALL
),
called AS (
    SELECT answer_id, call.tool_name, count(*) AS n
    FROM (SELECT answer_id, unnest(tool_calls) AS call FROM eval_answers) GROUP BY ALL
)
SELECT *, matched_count / greatest(expected_count, actual_count, 1) AS accuracy
FROM (
    SELECT
        answer_id, run_name, question_id,
        coalesce(sum(wanted.n), 0)::INT AS expected_count,
        coalesce(len(tool_calls), 0) AS actual_count,
        sum(least(coalesce(wanted.n, 0), coalesce(called.n, 0)))::INT AS matched_count
    FROM eval_answers
    SEMI JOIN eval_questions USING (question_id)
    LEFT JOIN wanted USING (question_id)
    LEFT JOIN called USING (answer_id, tool_name)
    GROUP BY ALL
)
