SELECT * FROM passengers WHERE sex = 'female'
