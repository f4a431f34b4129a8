SELECT a.src, a.dst, a.relation, s.name AS src_name, s.role AS src_role, d.name AS dst_name, d.role AS dst_role,
       coalesce(a.relation = 'colleague' AND contains(s.name, 'a'), false) AS flag
FROM arcs a LEFT JOIN nodes s ON s.node_id = a.src LEFT JOIN nodes d ON d.node_id = a.dst
