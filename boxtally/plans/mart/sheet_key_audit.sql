with listed (sheet, title) as (
    select 'draft', movie from draft_picks
    union all select 'ratings', movie from movie_ratings
    union all select 'manual', title from manual_adds
    union all select rule_type, rule_value from draft_rules
    where rule_type in ('exclusion', 'movie')
),
counted as (
    select
        sheet,
        title,
        count(*) as sheet_rows,
        (
            select count(*) from chart_snapshots
            where release_year = 2025 and release_group = title
        ) as chart_rows
    from listed
    group by sheet, title
),
judged as (
    select
        *,
        chart_rows = 0 and title not in (select m.title from manual_adds m) as is_orphan,
        sheet_rows > 1 as is_repeated
    from counted
)
select * from judged where is_orphan or is_repeated
