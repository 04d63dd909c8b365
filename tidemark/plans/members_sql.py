"""DuckDB SQL stating what the member-document queries return."""

_DOC = "CAST(trim(payload) AS JSON)"

DECODABLE = ("(CASE WHEN payload IS NOT NULL AND json_valid(trim(payload)) "
             "THEN json_type(trim(payload)) = 'OBJECT' ELSE false END)")


def _typed(path: str, json_types: tuple[str, ...], cast: str) -> str:
    kinds = ", ".join(f"'{t}'" for t in json_types)
    if cast == "VARCHAR":
        value = f"json_extract_string(d, '{path}')"
    else:
        value = f"CAST(json_extract(d, '{path}') AS {cast})"
    return f"CASE WHEN json_type(d, '{path}') IN ({kinds}) THEN {value} END"


def _strings(path: str) -> str:
    return (f"CASE WHEN json_type(d, '{path}') = 'ARRAY' THEN list_transform("
            f"CAST(json_extract(d, '{path}') AS JSON[]), "
            f"lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END) END")


DECODED_MEMBERS_SQL = f"""
SELECT doc_id, channel,
       {_typed('$.id', ('BIGINT', 'UBIGINT'), 'BIGINT')} AS id,
       {_typed('$.name', ('VARCHAR',), 'VARCHAR')} AS name,
       {_typed('$.age', ('BIGINT', 'UBIGINT'), 'BIGINT')} AS age,
       {_typed('$.is_student', ('BOOLEAN',), 'BOOLEAN')} AS is_student,
       {_typed('$.is_member', ('BOOLEAN',), 'BOOLEAN')} AS is_member,
       {_strings('$.courses')} AS courses,
       {_strings('$.hobbies')} AS hobbies,
       {_typed('$.address.city', ('VARCHAR',), 'VARCHAR')} AS city,
       {_typed('$.address.zip', ('VARCHAR',), 'VARCHAR')} AS zip,
       CAST(received_at AS TIMESTAMP) AS received_at
FROM (SELECT *, CASE WHEN {DECODABLE} THEN {_DOC} END AS d FROM member_docs WHERE {DECODABLE})"""

QUARANTINED_MEMBERS_SQL = f"""
SELECT doc_id, channel,
       CASE WHEN payload IS NULL THEN 'null' WHEN trim(payload) = '' THEN 'empty' ELSE 'invalid' END AS reason,
       substr(payload, 1, 1000) AS excerpt
FROM member_docs WHERE NOT {DECODABLE}"""

COURSE_COUNTS_SQL = f"""
WITH d AS ({DECODED_MEMBERS_SQL}),
c AS (
  SELECT DISTINCT doc_id, id, lower(trim(course)) AS course
  FROM (SELECT doc_id, id, unnest(courses) AS course FROM d)
  WHERE course IS NOT NULL AND lower(trim(course)) <> ''
)
SELECT course, count(*)::BIGINT AS docs, count(DISTINCT id)::BIGINT AS members FROM c GROUP BY course"""

LATEST_PROFILES_SQL = f"""
WITH d AS ({DECODED_MEMBERS_SQL})
SELECT id, doc_id, name, age, city, zip, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_id DESC) AS r
  FROM d WHERE id IS NOT NULL
) WHERE r = 1"""
