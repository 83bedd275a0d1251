-- Every number cell of every sheet with the text of row 0 in its column.
with cells as (
  select path, modified, sheet_idx, row, sheet, unnest(generate_series(0, len(cells) - 1)) as col, cells
  from sheet_rows
)
select c.path, c.modified, c.sheet_idx, c.row, c.col, c.sheet, c.cells[c.col + 1].num as num, h.cells[c.col + 1].text as header
from cells c
left join sheet_rows h on h.path = c.path and h.modified = c.modified and h.sheet_idx = c.sheet_idx and h.row = 0
where c.cells[c.col + 1].kind = 'number'
