SELECT spelling,
       coalesce(array_to_string(list_transform(regexp_extract_all(spelling, '\p{L}+|\P{L}+'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS titled
FROM (SELECT location AS spelling FROM ad_interactions UNION SELECT ad_platform FROM ad_interactions)
WHERE spelling IS NOT NULL
