with counted as (
    select round_drafted, coalesce(revenue, 0) as counted_revenue, multiplier
    from {{box_office_mart}}
    where round_drafted is not null and isfinite(multiplier)
    qualify row_number() over (
        partition by round_drafted, overall_pick, name, title
        order by loaded_date desc nulls last, revenue desc nulls last, multiplier desc
    ) = 1
)
select
    round_drafted,
    count(*) as picks,
    sum(counted_revenue)::bigint as total_revenue,
    median(counted_revenue::double) as median_revenue,
    sum(counted_revenue * multiplier::double) as total_score,
    count(*) filter (multiplier > 1) as boosted_picks
from counted
group by all
