with required (worksheet, wanted) as (
    values
        ('Draft', ['round', 'overall_pick', 'name', 'movie']),
        ('ratings', ['movie', 'rated', 'genres']),
        ('Manual Adds', ['title', 'revenue', 'domestic_rev', 'foreign_rev', 'release_date']),
        ('Multipliers and Exclusions', ['type', 'value', 'multiplier'])
),
headers as (
    select export_id, worksheet, wanted, [
        translate(coalesce(cell, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        for cell in cells
    ] as names
    from sheet_exports join required using (worksheet)
    where row_no = 1
),
accepted as (
    select export_id, worksheet, names, unnest(wanted) as column_name
    from headers h
    where list_has_all(names, wanted) and list_unique(names) = len(names) and not exists (
        from sheet_exports e
        where e.export_id = h.export_id and e.worksheet = h.worksheet and len(cells) <> len(names)
    )
)
select
    export_id, row_no, column_name, worksheet,
    coalesce(cells[list_position(names, column_name)], '') as cell
from sheet_exports join accepted using (export_id, worksheet)
where row_no <> 1
