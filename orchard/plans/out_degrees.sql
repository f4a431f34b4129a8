SELECT src AS vertex, count(*)::BIGINT AS out_degree FROM arcs GROUP BY src
