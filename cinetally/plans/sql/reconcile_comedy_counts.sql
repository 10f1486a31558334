WITH counts AS (
    SELECT movie_id,
           count(*) FILTER (
               contains(genres, 'Comedy')
               AND movie_id IN (SELECT movie_id FROM logged WHERE rating >= 3 OR isnan(rating))
           ) AS genre_count,
           count(DISTINCT movie_id) FILTER (
               contains(line, 'Comedy')
               AND movie_id IN (SELECT movie_id FROM rating_pairs WHERE rating >= 3 AND NOT isnan(rating))
           ) AS line_count
    FROM movie_pairs
    GROUP BY movie_id
)
SELECT * FROM counts WHERE genre_count <> line_count
