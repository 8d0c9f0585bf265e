-- uses: prepare_observations
SELECT * FROM prepare_observations
