-- Each document's words, and the places where a licence is named outright.
with texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, flatten([
        [{'word': i - 1, 'label': 'mit'} for i in range(1, len(words))
            if words[i] = 'mit' and words[i + 1] = 'license'],
        [{'word': i - 1, 'label': 'apache'} for i in range(1, len(words))
            if words[i] = 'apache' and words[i + 1] = 'license'],
        [{'word': i - 1, 'label': 'gpl'} for i in range(1, len(words))
            if words[i] = 'general' and words[i + 1] = 'public' and words[i + 2] = 'license']
    ]) as places
    from texts
)
select
    doc_id, n_words, len(places) as n_base,
    list_min([place.word for place in places]) as first_word,
    list_max([place.word for place in places]) as last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label for place in places])), ','), '')
        as base_labels
from placed
