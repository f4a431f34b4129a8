SELECT src, dst, relation FROM arcs
