with cells as (
    select 'manual' as sheet, title as subject, column_name, cell
    from manual_adds
    unpivot (cell for column_name in (revenue, domestic_rev, foreign_rev, release_date))
    union all
    select 'draft', movie, column_name, cell
    from draft_picks unpivot (cell for column_name in ("round", overall_pick))
    union all
    select 'rules', rule_value, 'rule_type', rule_type from draft_rules
    union all
    select 'rules', rule_value, 'multiplier', multiplier
    from draft_rules
    where rule_type in ('movie', 'round')
),
readings as (
    select
        *,
        regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') as is_number,
        regexp_extract(
            cell, '^\s*(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)([ T]\d\d?:[\d:.]+)?\s*$', 1
        ) as date_text
    from cells
    where cell <> ''
)
select
    sheet, subject, column_name, cell,
    case
        when sheet = 'draft'
            then if(regexp_full_match(cell, '[1-9]\d*'), null, 'not_a_plain_number')
        when column_name = 'rule_type'
            then if(cell in ('exclusion', 'movie', 'round'), null, 'unknown_rule_type')
        when column_name = 'release_date'
            then if(try_cast(date_text as date) is null, 'unreadable_date', null)
        when column_name = 'multiplier' and not isfinite(try_cast(cell as float)) then 'not_finite'
        when not is_number then 'unreadable_number'
        when column_name = 'multiplier' then null
        when try_cast(trim(cell) as bigint) is null then 'unreadable_number'
        when try_cast(trim(cell) as int) is null then 'too_large'
    end as problem,
    count(*) as sheet_rows
from readings
where problem is not null
group by all
