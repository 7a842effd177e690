-- The mart of every year with its amounts as a list, and whether each row was scraped.
with rules as {{draft_rules_split}},
withheld as (
    select title from manual_adds
    union
    select movie from rules where rule_type = 'exclusion'
),
figures (draft_year, title, amounts, day, is_scraped) as (
    select release_year, release_group, amounts, scraped_date, true
    from {{snapshot_amounts}}
    where release_group not in (from withheld)
    union all
    select
        unnest((select list(distinct release_year) from chart_snapshots) || [null]),
        title, amounts, first_seen_date, false
    from {{manual_amounts}}
)
select
    f.draft_year, f.title, f.amounts, f.is_scraped,
    f.day::timestamp as loaded_date,
    p.round as round_drafted,
    p.overall_pick,
    coalesce(m.multiplier, r.multiplier, 1) as multiplier,
    p.drafter_name as name,
    g.rated,
    g.genres
from figures f
left join draft_picks p on p.movie = f.title
left join movie_ratings g on g.movie = f.title
left join rules m on m.rule_type = 'movie' and m.movie = f.title
left join rules r on r.round = p.round
