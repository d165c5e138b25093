"""DuckDB SQL stating what the notice queries that need no text processing return."""

LABEL_COUNTS_SQL = """
SELECT label, count(*)::BIGINT AS pairs FROM labelled_pairs GROUP BY label"""

TOP_PORTALS_SQL = """
WITH per AS (
    SELECT portal_id, count(DISTINCT notice_id)::BIGINT AS notices FROM notices GROUP BY portal_id
)
SELECT (row_number() OVER (ORDER BY notices DESC, portal_id))::INTEGER AS rank, portal_id, notices
FROM per ORDER BY notices DESC, portal_id LIMIT 15"""
