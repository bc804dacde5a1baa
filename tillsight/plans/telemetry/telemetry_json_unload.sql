-- Merging an object into an empty one drops its null members.
WITH documents AS MATERIALIZED (
    SELECT report_id, payload::JSON AS doc FROM terminal_telemetry WHERE json_valid(payload)
)
SELECT report_id, json_merge_patch('{}', to_json({
    report_id: report_id,
    terminal_id: doc->>'$.terminal_id',
    merchant_id:
        try_cast(trim(regexp_extract(doc->'$.merchant_id', '^(-?\d+|"\d+")$'), '"') AS BIGINT),
    reported_at: doc->>'$.reported_at',
    device: {
        model: doc->>'$.device.model',
        firmware_version: doc->>'$.device.firmware_version',
        connectivity: doc->>'$.device.connectivity',
        battery_percent: try_cast(
            trim(regexp_extract(doc->'$.device.battery_percent', '^(-?\d+|"\d+")$'), '"') AS BIGINT
        )
    },
    events: [
        json_merge_patch('{}', to_json({
            type: json_extract_string(event, '$.type'),
            severity: json_extract_string(event, '$.severity'),
            latency_ms: try_cast(trim(
                regexp_extract(json_extract(event, '$.latency_ms'), '^(-?\d+|"\d+")$'), '"'
            ) AS BIGINT)
        }))
        FOR event IN json_extract(doc, '$.events[*]')
    ]
}))::VARCHAR AS document
FROM documents
WHERE json_type(doc) = 'OBJECT'
