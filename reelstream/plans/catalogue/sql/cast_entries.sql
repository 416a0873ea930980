-- One row per entry of a cast list.
FROM credits
SELECT id, unnest(cast_members).name AS actor_name
