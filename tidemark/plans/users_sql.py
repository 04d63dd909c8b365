"""DuckDB SQL stating what the user, catalog and file-listing queries return."""

CURRENT_USERS_SQL = """
WITH rec AS (
  SELECT *, lower(trim(op)) AS o FROM app_user_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')
),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, change_id DESC) AS r FROM rec)
  WHERE r = 1
),
first_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq, change_id) AS r
                 FROM rec WHERE o <> 'delete')
  WHERE r = 1
),
ids AS (SELECT user_id FROM app_users UNION SELECT user_id FROM win)
SELECT ids.user_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.name ELSE u.name END AS name,
       CASE WHEN w.user_id IS NOT NULL THEN w.email ELSE u.email END AS email,
       CAST(CASE WHEN u.user_id IS NOT NULL THEN u.created_at ELSE f.changed_at END AS TIMESTAMP) AS created_at
FROM ids
LEFT JOIN app_users u ON u.user_id = ids.user_id
LEFT JOIN win w ON w.user_id = ids.user_id
LEFT JOIN first_kept f ON f.user_id = ids.user_id
WHERE (w.user_id IS NULL AND u.user_id IS NOT NULL) OR (w.user_id IS NOT NULL AND w.o <> 'delete')"""

USER_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, NULL AS seq, NULL AS change_id, false AS gone, name, email, CAST(created_at AS TIMESTAMP) AS since FROM app_users
  UNION ALL
  SELECT user_id, seq, change_id, lower(trim(op)) = 'delete', name, email, CAST(changed_at AS TIMESTAMP)
  FROM (SELECT DISTINCT ON (change_id) * FROM app_user_changes)
  WHERE lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')
),
n AS (SELECT *, lead(since) OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM e)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST, change_id NULLS FIRST) AS INTEGER) AS version,
       name, email, since AS valid_from, valid_to
FROM n WHERE NOT gone"""

DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(*)::BIGINT AS users, list_sort(list(user_id)) AS user_ids
FROM app_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

NAME_TOKENS_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, parts[pos] AS token
FROM (SELECT user_id, string_split(name, ' ') AS parts FROM app_users WHERE name IS NOT NULL) AS s,
     LATERAL (SELECT unnest(generate_series(1, len(s.parts))) AS pos) AS g"""

TOKEN_COUNTS_SQL = f"""
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT user_id)::BIGINT AS users
FROM ({NAME_TOKENS_SQL}) WHERE token <> '' GROUP BY token"""

USERS_COPY_AFTER_DELETE_SQL = """
SELECT user_id AS id, name, email FROM app_users
WHERE NOT coalesce(user_id = (SELECT min(user_id) FROM app_users), false)"""

USERS_WITHOUT_POST_DOMAIN_SQL = """
SELECT user_id, name, email, CAST(created_at AS TIMESTAMP) AS created_at FROM app_users
WHERE NOT coalesce(ends_with(email, '@post.example.org'), false)"""

USERS_INSERTED_TWICE_SQL = """
SELECT user_id AS id, name, email FROM app_users
UNION ALL
SELECT user_id AS id, name, email FROM app_users"""

USERS_SNAPSHOT_SQL = "SELECT user_id, name, email, CAST(created_at AS TIMESTAMP) AS created_at FROM app_users"

DATA_FILES_SQL = """
SELECT path, size, CAST(modified_at AS TIMESTAMP) AS modified_at FROM storage_files
WHERE NOT is_dir AND size > 0
  AND len(list_filter(string_split(path, '/'), lambda p: starts_with(p, '_') OR starts_with(p, '.'))) = 0"""

CSV_FILES_SQL = "SELECT path FROM storage_files WHERE NOT is_dir AND ends_with(path, '.csv')"

LOAD_PLAN_SQL = f"""
WITH p AS ({DATA_FILES_SQL}),
l AS (SELECT source_file AS path, count(*)::BIGINT AS rows, CAST(max(loaded_at) AS TIMESTAMP) AS last_loaded_at FROM fuel_bars GROUP BY 1)
SELECT path, CASE WHEN l.rows IS NULL THEN 'new' WHEN p.size IS NULL THEN 'missing' WHEN modified_at > last_loaded_at THEN 'changed' ELSE 'loaded' END AS state,
       size, modified_at, coalesce(l.rows, 0)::BIGINT AS rows, last_loaded_at
FROM p FULL JOIN l USING (path) WHERE l.rows IS NOT NULL OR ends_with(path, '.csv')"""
