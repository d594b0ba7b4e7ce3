SELECT tweet_id, user_name, text FROM tweets
WHERE coalesce(contains(text, '🔥'), false) OR coalesce(contains(text, 'https://'), false)
