-- One row per post and tracked term that it mentions.
SELECT * FROM (
    SELECT *, unnest(['DisneyPlus', 'Disney+', 'Pixar', 'Avengers', 'StarWars']) AS term
    FROM {{decoded_posts}}
)
WHERE regexp_matches(
    replace(
        translate(post_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        lower(term), 'T' || right(lower(term), 1)
    ),
    '(^|[^\pL\pN_])T.($|[^\pL\pN_])'
)
