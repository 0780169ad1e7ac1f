-- uses: review_vintages
SELECT taster_name, count(*) AS number_tested, count(peers) AS n_compared,
       avg(points) FILTER (peers IS NOT NULL) AS own_mean, avg(peers) AS peer_mean
FROM (
    SELECT taster_name, points, (
               SELECT avg(peer.points) FROM review_vintages peer
               WHERE peer.taster_name <> own.taster_name AND peer.country = own.country
                 AND peer.variety IS NOT DISTINCT FROM own.variety
           ) AS peers
    FROM review_vintages own WHERE taster_name IS NOT NULL
)
GROUP BY ALL
