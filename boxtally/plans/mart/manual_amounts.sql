-- The hand-entered rows with their three amounts as a list of 64-bit numbers, and their date.
select
    title,
    [
        if(
            regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
            try_cast(trim(cell) as bigint),
            null
        )
        for cell in [revenue, domestic_rev, foreign_rev]
    ] as amounts,
    try_cast(
        regexp_extract(
            release_date, '^\s*(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)([ T]\d\d?:[\d:.]+)?\s*$', 1
        ) as date
    ) as first_seen_date
from manual_adds
