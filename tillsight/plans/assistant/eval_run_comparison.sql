WITH texts(question_id, author, body) AS (
    SELECT question_id, 'key', expected_answer
    FROM eval_questions WHERE answer_type = 'exact_numeric'
    UNION ALL
    SELECT question_id, run_name, coalesce(answer_text, '')
    FROM eval_answers WHERE run_name IN ('baseline', 'candidate')
    QUALIFY row_number() OVER (
        PARTITION BY question_id, run_name ORDER BY answered_at DESC, answer_id DESC
    ) = 1
),
figures AS (
    SELECT question_id, author, [
        translate(number, ',M', '')::DECIMAL(28, 10) * if(number LIKE '%M', 1000000, 1)::DECIMAL(7)
        FOR number IN regexp_extract_all(body, '[0-9]+(,[0-9]{3})*([.][0-9]+)?M?')
    ] AS numbers
    FROM texts
),
judged AS (
    SELECT
        question_id, key.numbers[1] AS wanted, run.author,
        len([n FOR n IN run.numbers IF abs(n - key.numbers[1]) * 200 <= key.numbers[1]]) > 0 AS ok
    FROM (FROM figures WHERE author = 'key' AND len(numbers) > 0) key
    LEFT JOIN (FROM figures WHERE author <> 'key') run USING (question_id)
)
SELECT
    question_id,
    wanted::DOUBLE AS expected_value,
    bool_or(ok) FILTER (author = 'baseline') AS baseline_correct,
    bool_or(ok) FILTER (author = 'candidate') AS candidate_correct,
    coalesce(
        ['regressed', 'same', 'improved'][2 + candidate_correct::INT - baseline_correct::INT],
        'incomplete'
    ) AS verdict
FROM judged
GROUP BY question_id, wanted
