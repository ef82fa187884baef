-- uses: frequent_set_audiences
SELECT images, len(images)::INTEGER AS n_images, n_clients
FROM frequent_set_audiences
WHERE len(images) > 1
