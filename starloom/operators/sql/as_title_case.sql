list_reduce(
    list_transform(regexp_extract_all(' ' || {{}}, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                   lambda run: upper(run[1]) || lower(run[2:])),
    lambda done, run: done || run)[2:]
