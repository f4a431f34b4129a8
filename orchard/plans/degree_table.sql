WITH v AS (SELECT node_id, name, role, true AS listed FROM nodes
           UNION ALL
           SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
           WHERE id NOT IN (SELECT node_id FROM nodes)),
i AS (SELECT dst AS node_id, count(*) AS n FROM arcs GROUP BY dst),
o AS (SELECT src AS node_id, count(*) AS n FROM arcs GROUP BY src),
ro AS (SELECT a.dst AS node_id, count(DISTINCT v.role) AS n FROM arcs a LEFT JOIN v ON v.node_id = a.src GROUP BY a.dst)
SELECT v.node_id, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(o.n, 0)::BIGINT AS out_degree,
       coalesce(ro.n, 0)::BIGINT AS in_roles
FROM v LEFT JOIN i USING (node_id) LEFT JOIN o USING (node_id) LEFT JOIN ro USING (node_id)
