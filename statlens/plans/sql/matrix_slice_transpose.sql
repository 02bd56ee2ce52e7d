SELECT vec_id, unnest([1, 1, 1, 2, 2, 2]) AS row_no, unnest([1, 2, 3, 1, 2, 3]) AS col_no,
       unnest(embedding[2:4] || embedding[34:36]) AS cell
FROM embeddings WHERE len(embedding) = 64
