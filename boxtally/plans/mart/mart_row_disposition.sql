with exclusions as (select rule_value from draft_rules where rule_type = 'exclusion')
select
    release_group as title,
    case
        when release_year <> 2025 then 'other_year'
        when release_group is null and (exists (from manual_adds) or exists (from exclusions))
            then 'null_title'
        when release_group in (select m.title from manual_adds m) then 'overridden'
        when release_group in (from exclusions) then 'excluded'
        else 'kept'
    end as disposition,
    count(*) as row_count,
    min(scraped_date) as first_date,
    max(scraped_date) as last_date
from chart_snapshots
group by 1, 2
