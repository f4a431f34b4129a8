WITH RECURSIVE v AS (SELECT node_id, name, role, true AS listed FROM nodes
           UNION ALL
           SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
           WHERE id NOT IN (SELECT node_id FROM nodes)),
e AS (SELECT DISTINCT src, dst FROM arcs),
d(node_id, depth) AS (
  SELECT node_id, 0 FROM v
  UNION
  SELECT e.dst, d.depth + 1 FROM d JOIN e ON e.src = d.node_id
  WHERE d.depth < (SELECT count(*) FROM v))
SELECT node_id, max(depth)::INTEGER AS depth FROM d GROUP BY node_id
