"""Reference SQL (DuckDB dialect) for the feed parse, lookups and assessment.

These statements restate the jobs' rules in plain SQL over the same tables
registered as views under their names.  They are used by the test suite to
check the Spark jobs, never by the jobs themselves.  ``FEED_CTES`` defines:
input_files, layouts, data_lines (with row_index and the problem of each
line), parsed (well-formed lines of accepted files), readings, the corrected
and original lookups, and assessed_corrected / assessed_as_written.
"""

from __future__ import annotations

# One CSV field and a whole well-quoted line, in RE2 syntax.
_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
_LINE = rf'(?:{_FIELD})(?:,(?:{_FIELD}))*'


def _split(text: str) -> str:
    return (
        f"CASE WHEN position('\"' IN {text}) = 0 THEN string_split({text}, ',') "
        f"WHEN regexp_full_match({text}, '{_LINE}') THEN regexp_extract_all(',' || {text}, ',({_FIELD})', 1) END"
    )


def _unquote(field: str) -> str:
    return (
        f"nullif(CASE WHEN length({field}) >= 2 AND prefix({field}, '\"') AND suffix({field}, '\"') "
        f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') ELSE {field} END, '')"
    )


def _strip_cr(text: str) -> str:
    return f"CASE WHEN suffix({text}, chr(13)) THEN substr({text}, 1, length({text}) - 1) ELSE {text} END"


def _int_part(text: str) -> str:
    t = f"trim({text}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END"
    )


def _quantity(text: str) -> str:
    t = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def percent_corrected_sql(text: str) -> str:
    t = f"trim({text}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(,[0-9]+)?%') THEN CAST(CAST(replace(replace({t}, '%', ''), ',', '.') "
        f"AS DECIMAL(30,10)) * 0.01 AS DECIMAL(9,6)) END"
    )


def percent_as_written_sql(text: str) -> str:
    kept = f"replace(regexp_replace({text}, '[^0-9,]', '', 'g'), ',', '.')"
    return f"TRY_CAST(TRY_CAST({kept} AS DECIMAL(30,10)) * 0.01 AS DECIMAL(9,6))"


def amount_corrected_sql(text: str) -> str:
    t = f"trim({text}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,3}}([.][0-9]{{3}})*(,[0-9]{{1,2}})?') "
        f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS DECIMAL(18,2)) END"
    )


def amount_as_written_sql(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, '[.,]', '', 'g') AS DECIMAL(18,2))"


_HEADER_TEXT = (
    "CASE WHEN prefix(h0, chr(65279)) THEN substr(h0, 2) ELSE h0 END"
)

FEED_CTES = f"""
WITH input_files AS (
  SELECT file_name, landed_at FROM feed_files WHERE folder = 'incoming' AND suffix(file_name, '.txt')
),
header_lines AS (
  SELECT file_name, min(line) AS header_line FROM feed_lines WHERE line_no = 0 GROUP BY file_name
),
header_text AS (
  SELECT f.file_name, f.landed_at, h.header_line,
         CASE WHEN h.header_line IS NULL THEN NULL ELSE {_HEADER_TEXT.replace('h0', _strip_cr('h.header_line'))} END AS htext
  FROM input_files f LEFT JOIN header_lines h USING (file_name)
),
header_names AS (
  SELECT *, CASE WHEN htext IS NULL THEN NULL ELSE
           list_transform(coalesce({_split('htext')}, string_split(htext, ',')),
             lambda x: CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"')
                       THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS names
  FROM header_text
),
layouts AS (
  SELECT file_name, landed_at, names,
         array_to_string(names, ',') AS header,
         coalesce(len(names), 0) AS n_fields,
         list_transform(coalesce(names, []::VARCHAR[]), lambda x: lower(x)) AS lower_names
  FROM header_names
),
layouts2 AS (
  SELECT *,
    coalesce(list_position(lower_names, 'id'), 0) AS pos_id,
    coalesce(list_position(lower_names, 'año'), 0) AS pos_anio,
    coalesce(list_position(lower_names, 'destino'), 0) AS pos_destino,
    coalesce(list_position(lower_names, 'estrato'), 0) AS pos_estrato,
    coalesce(list_position(lower_names, 'consumo'), 0) AS pos_consumo,
    coalesce(list_position(lower_names, 'observacion'), 0) AS pos_observacion,
    array_to_string(list_sort(list_filter(['id', 'año', 'destino', 'estrato', 'consumo'],
        lambda r: NOT list_contains(lower_names, r))), ',') AS missing
  FROM layouts
),
file_layouts AS (
  SELECT *, missing = '' AS accepted FROM layouts2
),
distinct_lines AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line
  FROM feed_lines l JOIN input_files f USING (file_name)
  WHERE l.line_no > 0
),
data_lines0 AS (
  SELECT file_name, line_no, line, {_strip_cr('line')} AS text FROM distinct_lines
),
data_lines1 AS (
  SELECT d.*, ROW_NUMBER() OVER (PARTITION BY d.file_name ORDER BY d.line_no) - 1 AS row_index,
         {_split('d.text')} AS fields
  FROM data_lines0 d WHERE d.text <> ''
),
data_lines AS (
  SELECT d.file_name, d.line_no, d.line, d.text, d.row_index, f.landed_at, f.accepted, f.n_fields,
         f.pos_observacion > 0 AS has_free_text,
         CASE WHEN d.fields IS NULL THEN 'unbalanced quote'
              WHEN len(d.fields) < f.n_fields THEN 'too few fields'
              WHEN len(d.fields) > f.n_fields THEN 'too many fields' END AS problem,
         d.fields, f.pos_id, f.pos_anio, f.pos_destino, f.pos_estrato, f.pos_consumo, f.pos_observacion
  FROM data_lines1 d JOIN file_layouts f USING (file_name)
),
parsed AS (
  SELECT file_name, line_no, line, row_index, landed_at, has_free_text, n_fields,
         {_unquote('list_extract(fields, pos_id)')} AS id,
         {_unquote('list_extract(fields, pos_anio)')} AS anio,
         {_unquote('list_extract(fields, pos_destino)')} AS destino,
         {_unquote('list_extract(fields, pos_estrato)')} AS estrato,
         {_unquote('list_extract(fields, pos_consumo)')} AS consumo,
         CASE WHEN pos_observacion > 0 THEN {_unquote('list_extract(fields, pos_observacion)')} END AS observacion
  FROM data_lines WHERE accepted AND problem IS NULL
),
readings AS (
  SELECT file_name, line_no, id AS record_id, {_int_part('anio')} AS tax_year, destino AS category,
         CASE WHEN estrato IS NULL THEN 0 ELSE {_int_part('estrato')} END AS tier,
         {_quantity('consumo')} AS quantity, row_index, landed_at
  FROM parsed
),
rates_c AS (
  SELECT trim(destino, ' ') AS category,
         CASE WHEN estrato IS NULL THEN 0 ELSE TRY_CAST(trim(estrato, ' ') AS INTEGER) END AS tier,
         {percent_corrected_sql('tarifa_sobre_consumo')} AS rate
  FROM rates
),
floors_c AS (
  SELECT TRY_CAST(trim(anio, ' ') AS INTEGER) AS tax_year, {amount_corrected_sql('minimo')} AS floor_amount FROM floors
),
caps_c AS (
  SELECT TRY_CAST(trim(anio, ' ') AS INTEGER) AS tax_year, trim(destino, ' ') AS category,
         {amount_corrected_sql('maximo')} AS cap_amount
  FROM caps
),
rates_w AS (
  SELECT destino AS category,
         CASE WHEN estrato IS NULL THEN 0 ELSE TRY_CAST(trim(estrato, ' ') AS INTEGER) END AS tier,
         {percent_as_written_sql('tarifa_sobre_consumo')} AS rate
  FROM rates
),
floors_w AS (
  SELECT TRY_CAST(trim(anio, ' ') AS INTEGER) AS tax_year, {amount_as_written_sql('minimo')} AS floor_amount FROM floors
),
caps_w AS (
  SELECT TRY_CAST(trim(anio, ' ') AS INTEGER) AS tax_year, destino AS category, {amount_as_written_sql('maximo')} AS cap_amount
  FROM caps
),
bounded_c AS (
  SELECT r.*, rc.rate IS NOT NULL AS rate_found, coalesce(rc.rate, 0)::DECIMAL(9,6) AS rate,
         fc.floor_amount, cc.cap_amount,
         CAST(coalesce(rc.rate, 0)::DECIMAL(9,6) * CAST(r.quantity AS DECIMAL(20,2)) AS DECIMAL(28,8)) AS base
  FROM readings r
  LEFT JOIN rates_c rc ON trim(r.category, ' ') = rc.category AND r.tier = rc.tier
  LEFT JOIN floors_c fc ON r.tax_year = fc.tax_year
  LEFT JOIN caps_c cc ON r.tax_year = cc.tax_year AND trim(r.category, ' ') = cc.category
),
assessed_corrected AS (
  SELECT *,
         CASE WHEN base < floor_amount THEN CAST(floor_amount AS DECIMAL(28,8))
              WHEN base > cap_amount THEN CAST(cap_amount AS DECIMAL(28,8)) ELSE base END AS bounded,
         CASE WHEN base IS NULL THEN 'null' WHEN base < floor_amount THEN 'floor'
              WHEN base > cap_amount THEN 'cap' ELSE 'within' END AS branch,
         CAST(round(CASE WHEN base < floor_amount THEN CAST(floor_amount AS DECIMAL(28,8))
              WHEN base > cap_amount THEN CAST(cap_amount AS DECIMAL(28,8)) ELSE base END, 2) AS DECIMAL(18,2)) AS tax,
         CAST(floor(row_index / 1000) + 1 AS INTEGER) AS batch_no
  FROM bounded_c
),
bounded_w AS (
  SELECT r.*, coalesce(rw.rate, 0)::DECIMAL(9,6) AS rate,
         coalesce(fw.floor_amount, 0)::DECIMAL(18,2) AS floor_amount,
         coalesce(cw.cap_amount, 0)::DECIMAL(18,2) AS cap_amount, cw.cap_amount IS NOT NULL AS cap_found,
         CAST(coalesce(rw.rate, 0)::DECIMAL(9,6) * CAST(r.quantity AS DECIMAL(20,2)) AS DECIMAL(28,8)) AS base
  FROM readings r
  LEFT JOIN rates_w rw ON r.category = rw.category AND r.tier = rw.tier
  LEFT JOIN floors_w fw ON r.tax_year = fw.tax_year
  LEFT JOIN caps_w cw ON r.tax_year = cw.tax_year AND r.category = cw.category
),
assessed_as_written AS (
  SELECT *,
         CASE WHEN base IS NULL THEN 'null' WHEN base < floor_amount THEN 'floor'
              WHEN base > cap_amount THEN 'cap' ELSE 'within' END AS branch,
         CAST(round(CASE WHEN base < floor_amount THEN CAST(floor_amount AS DECIMAL(28,8))
              WHEN base > cap_amount THEN CAST(cap_amount AS DECIMAL(28,8)) ELSE base END, 2) AS DECIMAL(18,2)) AS tax
  FROM bounded_w
)
"""

READING_COLS = "file_name, line_no, record_id, tax_year, category, tier, quantity"
ASSESSED_COLS = READING_COLS + ", rate, floor_amount, cap_amount, tax"
