-- The snapshots with their three amounts as 64-bit numbers, null where unreadable.
select
    *, amounts[1] as worldwide_amount, amounts[2] as domestic_amount, amounts[3] as foreign_amount
from (
    select *, [
        if(
            regexp_full_match(digits, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
            try_cast(trim(digits) as bigint),
            null
        )
        for digits in [
            replace(money[2:], ',', '') for money in [worldwide, domestic, foreign_gross]
        ]
    ] as amounts
    from chart_snapshots
)
