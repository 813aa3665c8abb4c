"""DuckDB SQL fragments stating the three cleaned logs, shared by the reference SQL
of the jobs (each job module keeps the SQL of its own queries beside their code).

The tables are views named after the stored tables (``answer_log`` and so on).
"""

# Leading or trailing white space in the Unicode sense, as an RE2 class.
EDGE_SPACE_RE = r"'^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$'"

TYPED_CTE = """
typed AS (
  SELECT epoch_ms("timestamp") AS "timestamp", solving_id, question_id, user_answer, user_id,
         CAST(elapsed_time AS DOUBLE) / 1000 AS elapsed_time_seconds
  FROM answer_log
)"""

BASIC_CTE = TYPED_CTE + """,
basic_complete AS (
  SELECT * FROM typed
  WHERE "timestamp" IS NOT NULL AND solving_id IS NOT NULL AND question_id IS NOT NULL
    AND user_answer IS NOT NULL AND elapsed_time_seconds IS NOT NULL AND user_id IS NOT NULL
),
basic_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, question_id, "timestamp"
                                 ORDER BY solving_id, elapsed_time_seconds, user_answer) AS rn
    FROM basic_complete) WHERE rn = 1
),
basic_floor AS (SELECT * FROM basic_dedup WHERE elapsed_time_seconds >= 1),
basic AS (
  SELECT "timestamp", solving_id, question_id, user_answer, user_id, elapsed_time_seconds FROM basic_floor
  WHERE elapsed_time_seconds <= (SELECT quantile_cont(elapsed_time_seconds, 0.99) FROM basic_floor)
)"""

STRICT_CTE = BASIC_CTE + f""",
strict_norm AS (
  SELECT "timestamp", solving_id, question_id,
         lower(regexp_replace(user_answer, {EDGE_SPACE_RE}, '', 'g')) AS user_answer,
         user_id, elapsed_time_seconds
  FROM basic_dedup WHERE elapsed_time_seconds > 0 AND elapsed_time_seconds >= 1
),
strict AS (
  SELECT * FROM strict_norm
  WHERE elapsed_time_seconds <= (SELECT quantile_cont(elapsed_time_seconds, 0.99) FROM strict_norm)
    AND starts_with(question_id, 'q') AND starts_with(user_id, 'u')
),
short AS (SELECT * FROM strict WHERE elapsed_time_seconds <= 120)"""

CAPPED_CTE = TYPED_CTE + f""",
capped_typed AS (
  SELECT "timestamp", solving_id, question_id, user_answer, user_id,
         CASE WHEN elapsed_time_seconds > 700 THEN 700.0 ELSE elapsed_time_seconds END AS elapsed_time_seconds
  FROM typed WHERE user_answer IS NOT NULL
),
capped_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, question_id, "timestamp"
                                 ORDER BY solving_id NULLS FIRST, elapsed_time_seconds NULLS FIRST,
                                          user_answer NULLS FIRST) AS rn
    FROM capped_typed) WHERE rn = 1
),
capped AS (
  SELECT "timestamp", solving_id, question_id,
         lower(regexp_replace(user_answer, {EDGE_SPACE_RE}, '', 'g')) AS user_answer, user_id, elapsed_time_seconds
  FROM capped_dedup
  WHERE regexp_full_match(question_id, 'q[0-9]+') AND user_id IS NOT NULL
    AND regexp_matches(user_id, '[^\\s\\pZ\\x{{85}}]')
)"""


def with_ctes(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body
