"""DuckDB SQL stating what is returned by the bundle and export jobs in ``tillroll.plans.bundle``."""

# White space as Python's str.strip() sees it, and the byte-order mark.
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_KEPT = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT file_id, line_no AS pos,
           regexp_replace(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '^\\x{{FEFF}}+', '') AS line
    FROM landing_lines
    WHERE file_id IN (SELECT file_id FROM landing_files WHERE kind = 'bundle')
      AND file_id NOT IN (SELECT file_id FROM landing_lines WHERE line IS NULL))
  WHERE line <> ''
)"""

_MARKER = "(starts_with(line, '=== ') AND ends_with(line, ' ==='))"

_SECTIONS = _KEPT + f""",
markers AS (
  SELECT file_id, pos AS start,
         CASE WHEN length(line) >= 8 THEN substr(line, 5, length(line) - 8) ELSE '' END AS section
  FROM kept WHERE {_MARKER}
),
ranges AS (
  SELECT *, lead(start) OVER (PARTITION BY file_id ORDER BY start) AS nxt,
         max(start) OVER (PARTITION BY file_id, section) AS latest
  FROM markers
),
counted AS (
  SELECT k.file_id, r.section, k.pos, k.line
  FROM kept k JOIN ranges r ON k.file_id = r.file_id AND k.pos > r.start
       AND (r.nxt IS NULL OR k.pos < r.nxt)
  WHERE r.start = r.latest AND NOT (starts_with(k.line, '=== ') AND ends_with(k.line, ' ==='))
)"""

BUNDLE_LINES = _KEPT + "\nSELECT file_id, pos, line FROM kept"

BUNDLE_SECTIONS = _SECTIONS + "\nSELECT file_id, section, pos, line FROM counted"

BUNDLE_MANIFEST = _SECTIONS + """,
names AS (SELECT file_id, section FROM ranges WHERE start = latest),
counts AS (SELECT file_id, section, count(*) AS n FROM counted GROUP BY ALL)
SELECT n.file_id, n.section,
       CAST(row_number() OVER (PARTITION BY n.file_id ORDER BY n.section) AS INTEGER) AS ordinal,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_lines
FROM names n LEFT JOIN counts c ON c.file_id = n.file_id AND c.section = n.section"""

BUNDLE_SPLIT = _SECTIONS + """
SELECT file_id, section, row_number() OVER (PARTITION BY file_id, section ORDER BY pos) AS line_no, line
FROM counted
WHERE section NOT IN ('', '.', '..') AND NOT contains(section, '/') AND NOT contains(section, '\\')"""


def _field(expr: str) -> str:
    v = f"CAST({expr} AS VARCHAR)"
    return (f"(CASE WHEN {v} IS NULL THEN '' WHEN regexp_matches({v}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END)")


def _line(cols: list[str]) -> str:
    return " || ',' || ".join(_field(c) for c in cols)


_TABLES = (("customers", "customers.csv", ["customer_id", "first_name", "last_name", "email", "created_at"]),
           ("categories", "categories.csv", ["category_id", "category_name"]),
           ("products", "products.csv", ["product_id", "product_name", "category_id", "price", "sku"]),
           ("order_headers", "orders.csv", ["order_id", "customer_id", "order_date", "total_amount"]),
           ("order_items", "order_items.csv",
            ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]))

_ROWS = "\n  UNION ALL\n".join(
    f"  SELECT {i} AS s, {cols[0]} AS k, {_line(cols)} AS line FROM {t}"
    for i, (t, _, cols) in enumerate(_TABLES, start=1))
_HEADS = "\n  UNION ALL\n".join(
    f"  SELECT {i} AS s, '{name}' AS section, '{','.join(cols)}' AS header"
    for i, (_, name, cols) in enumerate(_TABLES, start=1))

BUNDLE_EXPORT = f"""
WITH rows_ AS (
{_ROWS}
), heads AS (
{_HEADS}
), body AS (
  SELECT s, line, row_number() OVER (PARTITION BY s ORDER BY k ASC NULLS LAST, line) AS rn FROM rows_
), counts AS (
  SELECT h.s, h.section, h.header, (SELECT count(*) FROM rows_ r WHERE r.s = h.s) AS n FROM heads h
), offsets AS (
  SELECT *, coalesce(sum(n + 3) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM counts
)
SELECT section, CAST(off + 1 AS BIGINT) AS line_no, '=== ' || section || ' ===' AS line FROM offsets
UNION ALL SELECT section, CAST(off + 2 AS BIGINT), header FROM offsets
UNION ALL SELECT o.section, CAST(o.off + 2 + b.rn AS BIGINT), b.line FROM body b JOIN offsets o USING (s)
UNION ALL SELECT section, CAST(off + n + 3 AS BIGINT), '' FROM offsets WHERE s < 5"""

CSV_EXPORT = f"""
SELECT CAST(1 AS BIGINT) AS line_no, 'customer_id,first_name,last_name,email,created_at' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY customer_id ASC NULLS LAST, line) AS BIGINT), line
FROM (SELECT customer_id, {_line(_TABLES[0][2])} AS line FROM customers)"""
