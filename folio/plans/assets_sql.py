"""Reference SQL (DuckDB dialect) for the asset jobs, used as independent tests."""

_NAME = "regexp_extract(path, '[^/]*$')"
_DIR = "regexp_extract(path, '^(.*)/[^/]*$', 1)"
_EXT = f"regexp_extract({_NAME}, '^.+(\\.[^.]+)$', 1)"
_STEM = f"{_NAME}[1:length({_NAME}) - length({_EXT})]"

SCRUB_ASSETS_SQL = """
SELECT asset_id, kind, kind NOT IN ('link', 'annotation', 'widget') AS kept_light,
       kind NOT IN ('link', 'annotation', 'widget', 'metadata', 'thumbnail', 'embedded_file') AS kept_full
FROM doc_assets"""

_GROUPED = f"""
grouped AS (
  SELECT asset_id, kind, payload, referenced, {_DIR} AS dir,
         CASE WHEN length(regexp_replace({_STEM}, '\\P{{Nd}}', '', 'g')) >= 4
              THEN regexp_replace({_STEM}, '\\P{{Nd}}', '', 'g')[1:4] END AS feature
  FROM doc_assets
),
named AS (SELECT *, dir || '/' || feature || '.pdf' AS out_path FROM grouped WHERE feature IS NOT NULL)"""


def _compact(dropped: str, never_shared: str) -> str:
    return f"""WITH {_GROUPED.strip()},
kept AS (SELECT * FROM named WHERE referenced AND kind NOT IN ({dropped}))
SELECT asset_id, out_path, kind,
       CASE WHEN kind IN ({never_shared}) THEN asset_id
            ELSE min(asset_id) OVER (PARTITION BY dir, feature, kind, payload) END AS canonical_id
FROM kept"""


COMPACT_ASSETS_SQL = _compact("''", "'image', 'font'")

MERGE_ASSET_SHRINK_SQL = (
    "SELECT out_path, asset_id, kind, canonical_id FROM ("
    + _compact("'link', 'annotation', 'widget', 'metadata', 'thumbnail', 'embedded_file'", "''")
    + ")"
)

RECOMPRESS_CANDIDATES_SQL = """
SELECT asset_id, path, octet_length(payload)::BIGINT AS old_length FROM doc_assets
WHERE kind = 'image' AND payload IS NOT NULL AND octet_length(payload) >= 65536"""
