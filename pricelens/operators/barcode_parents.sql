-- Catalogued barcodes whose parent exists, with the parent's code.
select b.id as barcode_id, b.code as barcode, b.pid as parent_id, p.code as parent_code
from db1_product b join db1_product p on p.id = b.pid
where b.class = 14745603 and b.type = 14745604
