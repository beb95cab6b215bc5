SELECT *,
    EXISTS (SELECT 1 FROM gates WHERE gates.gate_id = second_gate) AS second_known,
    EXISTS (SELECT 1 FROM gates WHERE gates.gate_id = last_gate) AS last_known
FROM (
    SELECT flight_id, scheduled_time, gate_id, coalesce(len(pieces), 0)::INTEGER AS n_gates,
        coalesce(pieces[2], pieces[1]) AS second_gate, pieces[-1] AS last_gate
    FROM (SELECT *, string_split(gate_id, ',') AS pieces FROM flights)
)
