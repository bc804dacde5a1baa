SELECT
    question_id,
    question AS input_query,
    json_merge_patch('{}', to_json({
        ground_truth_output:
            expected_answer || ' The response must not make this mistake: ' || trap,
        ground_truth_invocations: [
            {tool_name: trim(name, ' ')}
            FOR name IN string_split(expected_tools, ',') IF trim(name, ' ') <> ''
        ]
    }))::VARCHAR AS ground_truth
FROM eval_questions
WHERE expected_tools IS NOT NULL
