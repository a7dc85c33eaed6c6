-- One table name per meaningful line of the listing.
SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> ''
