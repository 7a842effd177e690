with careers as (
    select
        player_id,
        count(distinct season_year) as seasons,
        count(*) as games,
        sum(pts)::bigint as total_pts,
        max(pts) as best_pts
    from {{player_lines}}
    where season_type = 'Regular Season'
    group by all
),
profiles as (
    from player_index
    qualify row_number() over (
        partition by person_id order by season_year desc, fetched_at desc
    ) = 1
)
select
    careers.*, player_last_name, player_position, country,
    case
        when regexp_full_match(height, '\d-\d\d?') then 12 * height[1]::int + height[3:]::int
    end as height_inches,
    person_id is not null as in_index
from careers left join profiles on person_id = player_id
