SELECT shopper_id, country, unnest(['beer', 'wine', 'spirit']) AS drink, unnest([1, 2, 3]) AS drink_code,
       unnest([beer_servings, wine_servings, spirit_servings]) AS servings
FROM shoppers WHERE country IN ('Arvenia', 'Belmark', 'Dunmere', 'Fjördal')
