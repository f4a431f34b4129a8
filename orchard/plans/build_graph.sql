WITH v AS (SELECT node_id, name, role, true AS listed FROM nodes
           UNION ALL
           SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
           WHERE id NOT IN (SELECT node_id FROM nodes))
SELECT node_id, name, role, listed FROM v
