-- Cultivate / Inquiry Generation campaigns carrying the exact channel 'paper', copies once.
SELECT DISTINCT stream_key, stream_name, product, sub_product, channel_list
FROM streams
WHERE product = 'Cultivate' AND sub_product = 'Inquiry Generation'
  AND list_contains(channel_list, 'paper')
