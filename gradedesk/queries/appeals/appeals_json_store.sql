SELECT * FROM appeals
