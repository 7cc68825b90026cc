"""Reference SQL (DuckDB dialect) stating what the edge-list jobs return.

Each constant is a complete query over the tables registered as views under
their names; tests compare the Spark jobs with them.  The ranking queries
spell out the recurrence one CTE per update.
"""

from __future__ import annotations

# Valid edges of the edge_lines table: hidden files skipped, each
# (path, line_no) once, BOM on line 1 and one trailing CR removed, blank and
# comment lines skipped, exactly two non-empty tab-separated fields.
EDGES_CTE = """
WITH raw AS (
  SELECT DISTINCT path, line_no, value FROM edge_lines
  WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
clean AS (
  SELECT path, line_no,
         CASE WHEN ends_with(v1, chr(13)) THEN substr(v1, 1, length(v1) - 1) ELSE v1 END AS line
  FROM (SELECT path, line_no,
               CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                    ELSE value END AS v1
        FROM raw)
),
parts AS (
  SELECT path, line_no, line, string_split(line, chr(9)) AS p
  FROM clean WHERE line <> '' AND NOT starts_with(line, '#')
),
edges AS (
  SELECT p[1] AS src, p[2] AS dst, path, line_no FROM parts
  WHERE len(p) = 2 AND p[1] <> '' AND p[2] <> ''
)
"""

READ_EDGE_LIST_SQL = EDGES_CTE + "SELECT src, dst FROM edges"

VERTEX_SET_SQL = EDGES_CTE + "SELECT src AS node FROM edges UNION SELECT dst FROM edges"

VERTEX_COUNT_SQL = EDGES_CTE + """
SELECT count(*)::BIGINT AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
"""

OUT_DEGREES_SQL = EDGES_CTE + """
SELECT src AS node, count(*)::BIGINT AS out_degree FROM edges GROUP BY src
"""

IN_DEGREES_SQL = EDGES_CTE + """
, v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT v.node, count(e.dst)::BIGINT AS in_degree
FROM v LEFT JOIN edges e ON e.dst = v.node GROUP BY v.node
"""

DANGLING_NODES_SQL = EDGES_CTE + """
SELECT dst AS node, count(*)::BIGINT AS in_degree FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
"""

DUPLICATE_EDGES_SQL = EDGES_CTE + """
SELECT src, dst, count(*)::BIGINT AS copies FROM edges GROUP BY src, dst HAVING count(*) >= 2
"""

DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
, v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
o AS (SELECT v.node, count(e.src) AS d FROM v LEFT JOIN edges e ON e.src = v.node GROUP BY v.node),
i AS (SELECT v.node, count(e.dst) AS d FROM v LEFT JOIN edges e ON e.dst = v.node GROUP BY v.node)
SELECT 'out' AS direction, d::BIGINT AS degree, count(*)::BIGINT AS nodes FROM o GROUP BY d
UNION ALL
SELECT 'in', d::BIGINT, count(*)::BIGINT FROM i GROUP BY d
"""

TOP_OUT_DEGREE_NODES_SQL = EDGES_CTE + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, src))::INTEGER AS pos, src AS node,
       count(*)::BIGINT AS out_degree, count(DISTINCT dst)::BIGINT AS distinct_targets
FROM edges GROUP BY src ORDER BY out_degree DESC, node LIMIT 20
"""

ADJACENCY_LISTS_SQL = EDGES_CTE + """
SELECT src AS node, list_sort(list(dst)) AS links FROM edges GROUP BY src
"""

INITIAL_RANKS_SQL = EDGES_CTE + """
, v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT DISTINCT src AS node, 0.85::DOUBLE / (SELECT count(*) FROM v) AS rank FROM edges
"""

QUARANTINE_BAD_LINES_SQL = """
WITH raw AS (
  SELECT DISTINCT path, line_no, value FROM edge_lines
  WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
clean AS (
  SELECT path, line_no, value,
         CASE WHEN ends_with(v1, chr(13)) THEN substr(v1, 1, length(v1) - 1) ELSE v1 END AS line
  FROM (SELECT path, line_no, value,
               CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                    ELSE value END AS v1
        FROM raw)
),
parts AS (
  SELECT path, line_no, value, string_split(line, chr(9)) AS p
  FROM clean WHERE line <> '' AND NOT starts_with(line, '#')
)
SELECT path, line_no, value,
       CASE WHEN len(p) = 1 THEN 'no_tab' WHEN len(p) > 2 THEN 'extra_field' ELSE 'empty_id' END AS reason
FROM parts WHERE NOT (len(p) = 2 AND p[1] <> '' AND p[2] <> '')
"""

UNWRITABLE_TARGET_IDS_SQL = EDGES_CTE + """
SELECT path, line_no, src, dst, len(string_split(dst, ','))::INTEGER AS parts
FROM edges WHERE contains(src, ',') OR contains(dst, ',')
"""

GRAPH_PROFILE_SQL = """
WITH raw AS (
  SELECT DISTINCT path, line_no, value FROM edge_lines
  WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
clean AS (
  SELECT path, line_no,
         CASE WHEN ends_with(v1, chr(13)) THEN substr(v1, 1, length(v1) - 1) ELSE v1 END AS line
  FROM (SELECT path, line_no,
               CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                    ELSE value END AS v1
        FROM raw)
),
parts AS (
  SELECT string_split(line, chr(9)) AS p FROM clean WHERE line <> '' AND NOT starts_with(line, '#')
),
edges AS (SELECT p[1] AS src, p[2] AS dst FROM parts WHERE len(p) = 2 AND p[1] <> '' AND p[2] <> ''),
v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT
  (SELECT count(*) FROM edges)::BIGINT AS edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges))::BIGINT AS distinct_edges,
  (SELECT count(*) FROM v)::BIGINT AS nodes,
  (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_loops,
  (SELECT count(*) FROM v WHERE node NOT IN (SELECT src FROM edges))::BIGINT AS dangling,
  (SELECT count(*) FROM v WHERE node NOT IN (SELECT dst FROM edges))::BIGINT AS no_in_links,
  (SELECT count(*) FROM parts WHERE NOT (len(p) = 2 AND p[1] <> '' AND p[2] <> ''))::BIGINT AS malformed
"""


def rank_sql(edges_cte: str, iterations: int = 2, damping: str = "0.85") -> str:
    """The recurrence as SQL: ``r0`` .. ``rK`` over a CTE text that defines ``edges``."""
    d = f"{damping}::DOUBLE"
    parts = [
        edges_cte,
        ", deg AS (SELECT src, count(*) AS n FROM edges GROUP BY src),",
        " v AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),",
        f" r0 AS (SELECT src AS node, {d} / (SELECT count(*) FROM v) AS rank FROM deg)",
    ]
    for k in range(1, iterations + 1):
        parts.append(
            f""", r{k} AS (
  SELECT node, {d} * sum(sh) + (1 - {d}) AS rank FROM (
    SELECT coalesce(e.dst, '') AS node, r.rank / coalesce(deg.n, 1) AS sh
    FROM r{k - 1} r LEFT JOIN edges e ON e.src = r.node LEFT JOIN deg ON deg.src = r.node
    UNION ALL SELECT node, 0 FROM r{k - 1})
  GROUP BY node)"""
        )
    return "\n".join(parts) + "\n"


RANK_WITHOUT_SINK_SQL = rank_sql(EDGES_CTE) + """
SELECT node, rank::FLOAT::DOUBLE AS rank FROM r2 WHERE node <> ''
"""

TOP_RANKED_NODES_SQL = rank_sql(EDGES_CTE) + """
SELECT (row_number() OVER (ORDER BY rank::FLOAT DESC, node))::INTEGER AS pos, node,
       rank::FLOAT::DOUBLE AS rank
FROM r2 WHERE node <> '' ORDER BY pos LIMIT 100
"""

NODE_RANK_REPORT_SQL = rank_sql(EDGES_CTE) + """
SELECT r.node, r.rank::FLOAT::DOUBLE AS rank,
       (SELECT count(*) FROM edges e WHERE e.dst = r.node)::BIGINT AS in_degree,
       (SELECT count(*) FROM edges e WHERE e.src = r.node)::BIGINT AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.src = r.node) = 0 AS dangling
FROM r2 r
"""

COPURCHASE_EDGES_CTE = """
WITH edges AS (
  SELECT CAST(a.l_partkey AS VARCHAR) AS src, CAST(b.l_partkey AS VARCHAR) AS dst
  FROM lineitem a JOIN lineitem b
    ON a.l_orderkey = b.l_orderkey AND a.l_linenumber < b.l_linenumber
  WHERE a.l_orderkey % 10 = 0 AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
)
"""

COPURCHASE_PART_RANKING_SQL = rank_sql(COPURCHASE_EDGES_CTE) + """
SELECT node, rank::FLOAT::DOUBLE AS rank FROM r2
"""

BASKET_EDGES_CTE = COPURCHASE_EDGES_CTE.replace("WHERE a.l_orderkey % 10 = 0 AND", "WHERE")

BASKET_GRAPH_RANKING_SQL = rank_sql(BASKET_EDGES_CTE) + """
SELECT node, rank::FLOAT::DOUBLE AS rank FROM r2
"""

TRADE_EDGES_CTE = """
WITH edges AS (
  SELECT 'c' || CAST(o.o_custkey AS VARCHAR) AS src, 's' || CAST(l.l_suppkey AS VARCHAR) AS dst
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  WHERE o.o_custkey IS NOT NULL AND l.l_suppkey IS NOT NULL
)
"""

TRADE_GRAPH_RANKING_SQL = rank_sql(TRADE_EDGES_CTE) + """
SELECT node, rank::FLOAT::DOUBLE AS rank FROM r2
"""

RANK_HISTORY_SQL = rank_sql(EDGES_CTE, 3) + """
SELECT 0 AS iteration, node, rank FROM r0 UNION ALL
SELECT 1, node, rank FROM r1 UNION ALL
SELECT 2, node, rank FROM r2 UNION ALL
SELECT 3, node, rank FROM r3
"""
