-- Every job once for each standard role that it belongs to.
SELECT *, unnest(list_filter(
    ['data analyst', 'data engineer', 'machine learning', 'data scientist', 'business analyst'],
    lambda keyword: contains(lower(title_normalized), keyword))) AS role
FROM jobs
