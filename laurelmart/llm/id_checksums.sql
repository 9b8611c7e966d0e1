-- The CRC-32 of each document's id as text, bit by bit.
SELECT doc_id,
       xor(4294967295, list_reduce(
           flatten([[(ascii(digit)::BIGINT >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
           lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
           4294967295)) AS checksum
FROM documents
