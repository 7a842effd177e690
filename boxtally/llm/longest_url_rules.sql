-- Each page's host and path, and the longest rule that fits them.
with rules (verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls as (
    select
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select urls.*, (
    select max_by(rules.host || rules.path, len(rules.host || rules.path))
    from rules
    where ends_with('.' || urls.host, '.' || rules.host) and starts_with(urls.path, rules.path)
) as rule
from urls
