FROM movies_metadata
SELECT belongs_to_collection.name AS collection_name,
       count(*) AS movies_in_collection,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE
           AS avg_collection_rating,
       sum(revenue)::BIGINT AS total_collection_revenue
WHERE belongs_to_collection IS NOT NULL
GROUP BY ALL
HAVING movies_in_collection >= 2
ORDER BY total_collection_revenue DESC NULLS FIRST, collection_name NULLS LAST
