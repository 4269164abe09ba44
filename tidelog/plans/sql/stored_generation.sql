SELECT * FROM stored_generations
