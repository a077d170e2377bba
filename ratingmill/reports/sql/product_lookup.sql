SELECT * FROM game_reviews WHERE asin = '0000000042'
