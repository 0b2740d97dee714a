SELECT array_to_string(list_transform(string_split(role, ' '), lambda word: upper(word[1]) || word[2:]), ' ') AS role,
    rank, skill_name, freq
FROM {{role_skill_counts}}
WHERE rank <= 10
